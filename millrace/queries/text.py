"""Word, n-gram and line queries. ``millrace.jobs.text`` runs these with file input and output."""

from pyspark.sql import DataFrame, SparkSession

from millrace.models.next_word import get_top_next_words
from millrace.operators import abstracts, lines, ngrams, sketches, words
from millrace.sources.folders import spread
from millrace.sources.tables import read_table

_READING_ORDER = ["article_id"]


def _read_articles(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "wiki_articles"))


def _read_triples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "abstract_triples")


def extract_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the Spanish abstracts from the triple dump as plain text.

    This is the corpus for the text jobs. Each abstract keeps its source file name and line number.
    """
    return abstracts.extract_abstracts(_read_triples(spark, folder))


def head_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 lines of each triple file as a sample input.

    Blank and comment lines are included, so the sample reflects the uncleaned data.
    """
    return lines.head(_read_triples(spark, folder), 100)


def sort_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the lines of all triple files globally.

    Lines are sorted in ascending code point order, and duplicates get consecutive positions.
    """
    return lines.sort_lines(_read_triples(spark, folder))


def count_consecutive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run of identical lines in the triple files with its length.

    For a sorted file, this gives each line's frequency. The zero-padded count allows lexicographic sorting.
    """
    return lines.run_lengths(_read_triples(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word in the abstracts.

    Stop words and accents are preserved, and abstracts are not deduplicated.
    """
    return words.word_counts(_read_articles(spark, folder), "abstract")


def word_count_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words in the abstracts by descending frequency.

    Ties are broken by word in ascending order, so the ranking is deterministic.
    """
    return words.rank_by_count(word_count(spark, folder), "word")


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words with the corpus and vocabulary sizes.

    The totals cover all words, so they can be used to compute relative frequencies.
    """
    return words.top_words(word_count(spark, folder), 10)


def space_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each raw space-separated token in the abstracts.

    Case, punctuation and empty tokens are preserved to show the text before any cleaning.
    """
    return words.space_token_counts(_read_articles(spark, folder), "abstract")


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the word counts of abstracts, titles and tweets, ordered by word.

    Each source is counted separately and then summed, as if the sources arrived at different times.
    """
    articles = _read_articles(spark, folder)
    tweet_records = spread(read_table(spark, folder, "tweet_topic"))
    merged_counts = words.merge_counts(
        words.word_counts(articles, "abstract"),
        words.word_counts(articles, "title"),
        words.word_counts(tweet_records, "msg_value"),
    )
    return words.rank_by_key(merged_counts, "word")


def extract_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all bigrams from the concatenated abstracts, in corpus order.

    A bigram may span two abstracts. Abstracts with no words are skipped without breaking the sequence.
    """
    return ngrams.ngram_sequence(
        _read_articles(spark, folder), "abstract", _READING_ORDER, 2
    )


def ngram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bigrams in the concatenated abstracts and rank them by descending frequency.

    A bigram may span two abstracts. Ties are broken by bigram in ascending order.
    """
    counts = ngrams.ngram_counts(
        _read_articles(spark, folder), "abstract", _READING_ORDER, 2
    )
    return words.rank_by_count(counts, "ngram")


def ngram_count_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bigrams and trigrams that do not cross document boundaries.

    Use this for unrelated documents, where an n-gram spanning two of them would be meaningless.
    """
    documents = spread(read_table(spark, folder, "documents"))
    occurrences = ngrams.ngrams_within_texts(documents, "text", [2, 3])
    return ngrams.count_ngrams(occurrences, ngrams.find_hot_bigrams(documents, "text"))


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact total and distinct n-gram counts for the abstracts, for n up to four.

    The abstracts are concatenated. ``approx_distinct_ngrams`` gives similar figures at a lower cost.
    """
    return ngrams.corpus_stats(
        _read_articles(spark, folder), "abstract", _READING_ORDER, [1, 2, 3, 4]
    )


def trigram_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build a trigram report from the raw triple dump, ranked by descending frequency.

    Report lines are in reverse lexicographic order, so ties are broken by trigram in descending order.
    """
    texts = spread(extract_abstracts(spark, folder))
    return ngrams.ngram_report(
        ngrams.ngram_counts(texts, "abstract", lines.FILE_ORDER, 3)
    )


def bigram_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Score frequent bigrams by pointwise mutual information (PMI).

    High scores indicate names and fixed phrases. Bigrams with fewer than five occurrences are excluded as too noisy.
    """
    return ngrams.collocations(_read_articles(spark, folder), "abstract")


def next_word_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most likely next words for each word in the abstracts.

    The result can be joined on ``word`` to complete a phrase. Probabilities are not smoothed.
    """
    return get_top_next_words(_read_articles(spark, folder), "abstract")


def approx_distinct_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct n-gram counts for n up to five, to help size an exact count job.

    The totals are exact, and the estimates have a standard error of about 1%.
    """
    return sketches.distinct_ngrams(
        _read_articles(spark, folder), "abstract", [1, 2, 3, 4, 5]
    )


def approx_frequent_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Find trigrams that account for at least 0.1% of all occurrences, without counting rare ones.

    Trigrams slightly below the threshold may be included. The count error is at most 0.025% of the total.
    """
    return sketches.frequent_ngrams(_read_articles(spark, folder), "abstract", 3)
