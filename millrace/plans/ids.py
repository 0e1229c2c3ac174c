"""Compact ids for long names, so that iterative jobs shuffle eight bytes instead of a URL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum hash collisions resolved per pass. Even 10**11 names are expected to produce only about 270.
_COLLISIONS_PER_PASS = 10_000


def build_id_encoder(
    names: DataFrame, column: str, bits: int = 64
) -> Callable[[Column], Column]:
    """An expression that gives each of the distinct ``names`` an id of its own.

    The id is a hash, so any table can be encoded without a join. The names are checked for
    clashes, and those that clash are hashed with another seed until none is left.
    """
    collisions_by_seed: list[list[int]] = []

    def encode_id(name: Column) -> Column:
        def hash_with_seed(seed: int) -> Column:
            return F.shiftright(F.xxhash64(F.lit(seed), name), 64 - bits)

        id_expr = hash_with_seed(0)
        for seed, collisions in enumerate(collisions_by_seed, start=1):
            id_expr = F.when(id_expr.isin(collisions), hash_with_seed(seed)).otherwise(
                id_expr
            )
        return id_expr

    while True:
        collisions_df = (
            names.groupBy(encode_id(F.col(column)).alias("id"))
            .count()
            .filter(F.col("count") > 1)
        )
        colliding_ids = [
            row.id
            for row in collisions_df.orderBy("id").limit(_COLLISIONS_PER_PASS).collect()
        ]
        if not colliding_ids:
            return encode_id
        collisions_by_seed.append(colliding_ids)
