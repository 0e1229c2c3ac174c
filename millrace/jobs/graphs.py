"""Link graph jobs. Input is a TSV edge list with source and target columns. Extra fields are ignored."""

from pyspark.sql import SparkSession

from millrace.jobs.reports import Report, first_lines, quarantine_rows, write_parquet
from millrace.operators import links
from millrace.operators import pagerank as ranking
from millrace.operators.pagerank import DAMPING, ITERATIONS, ConvergenceState
from millrace.operators.strong_components import rank_traps
from millrace.operators.triangles import triangle_counts
from millrace.sources.delimited import (
    parse_records,
    read_complete_tsv,
    read_edges,
    write_tsv,
)
from millrace.sources.folders import bind_work_folder_to_inputs
from millrace.sources.lines import read_lines
from millrace.sources.schemas import LINKS, PAGE_RANKS
from millrace.sources.stored import TableSpec


def validate_links(spark: SparkSession, edges: str, quarantine: str) -> Report:
    """Count incomplete lines, duplicate edges, self-loops and dangling nodes, and quarantine the incomplete lines."""
    parsed_df = parse_records(read_lines(spark, edges), LINKS, markers=False)
    write_parquet(links.find_invalid_links(parsed_df), quarantine)
    return links.graph_summary(parsed_df).first().asDict()


def pagerank(
    spark: SparkSession,
    edges: str,
    output: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strict: bool = False,
) -> Report:
    """Write each page's PageRank as TSV. Incomplete lines are quarantined, or fail the job in strict mode."""
    edges_df, invalid_df = read_edges(spark, edges, strict)
    page_count = write_tsv(ranking.pagerank(edges_df, iterations, damping), output)
    return {"pages": page_count, "short_lines": quarantine_rows(invalid_df, output)}


def converge_pagerank(
    spark: SparkSession,
    edges: str,
    work: str,
    output: str,
    damping: float = DAMPING,
    tolerance: float = 1e-3,
) -> Report:
    """Like pagerank, but iterate until convergence, resuming from any checkpoint in the work directory."""
    bind_work_folder_to_inputs(spark, work, edges)
    checkpoint_table = TableSpec(PAGE_RANKS).at(spark, work)
    iterations = checkpoint_table.last_batch()
    initial_state = (
        None
        if iterations is None
        else ConvergenceState(checkpoint_table.read(), iterations)
    )

    def save_checkpoint(state: ConvergenceState) -> None:
        checkpoint_table.replace(state.iterations, state.ranks)

    edges_df, invalid_df = read_edges(spark, edges)
    result = ranking.converged_pagerank(
        edges_df, damping, tolerance, initial_state, save_checkpoint
    )
    return {
        "pages": write_tsv(result.ranks, output),
        "iterations": result.iterations,
        "last_change": result.change,
        "error_bound": result.error,
        "short_lines": quarantine_rows(invalid_df, output),
    }


def count_triangles(spark: SparkSession, edges: str, output: str) -> Report:
    """Write each page's degree, triangle count and clustering coefficient. Incomplete lines are quarantined."""
    edges_df, invalid_df = read_edges(spark, edges)
    return {
        "pages": write_tsv(triangle_counts(edges_df), output),
        "short_lines": quarantine_rows(invalid_df, output),
    }


def find_rank_traps(spark: SparkSession, edges: str, output: str) -> Report:
    """Write each page's strongly connected component, the component's size, and whether it is a rank sink."""
    edges_df, invalid_df = read_edges(spark, edges)
    return {
        "pages": write_tsv(rank_traps(edges_df), output),
        "short_lines": quarantine_rows(invalid_df, output),
    }


def sort_ranks(spark: SparkSession, ranks: str, output: str) -> Report:
    """Sort stored ranks in descending order and report the top ten. Lines without a numeric rank are quarantined."""
    ranks_df, invalid_df = read_complete_tsv(spark, ranks, PAGE_RANKS)
    sorted_df = ranks_df.orderBy(*ranking.rank_order())
    page_count = write_tsv(sorted_df, output)
    return {
        "pages": page_count,
        "lines_set_aside": quarantine_rows(invalid_df, output),
        "first_lines": first_lines(sorted_df, 10),
    }
