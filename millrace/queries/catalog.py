"""Registry of all named queries."""

from millrace.discovery import get_public_functions
from millrace.queries import accidents, directory, films, graphs, search, text, tweets

QUERIES = get_public_functions(
    text, films, accidents, tweets, directory, search, graphs
)
