"""Command-line interface for the corpus jobs."""

from collections.abc import Sequence

from millrace import cli
from millrace.discovery import get_public_functions
from millrace.llm import jobs

PARAMETER_HELP = {
    "annotations": "Parquet with text and its spans of kind, start and end; without it, made-up examples are used",
    "archives": "a folder of WARC archives; to be normalised, also a file or a pattern",
    "documents": "Parquet with doc_id and text",
    "examples": "Parquet with text and lang",
    "labels": "Parquet with doc_id and quality, 0 or 1",
    "max_epochs": "how often a source may be repeated",
    "min_sites": "the number of sites from which a line is boilerplate",
    "model": "a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names",
    "output": "the folder to write",
    "pages": "Parquet with page_id, url and html",
    "salvage": "keep the records before the damage in a damaged archive, and list it in <output>-rejected",
    "seed": "decides which documents a part of an epoch takes",
    "share": "the words of the mix, as a multiple of those of the input",
    "site": "the column that names a document's site",
    "threshold": "the Jaccard similarity from which documents are linked",
    "weights": "SOURCE=WEIGHT for each source to take",
    "width": "the words in a shingle",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    cli.main(
        argv,
        cli.build_parser("millrace.llm", get_public_functions(jobs), PARAMETER_HELP),
    )
