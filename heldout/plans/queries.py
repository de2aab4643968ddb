"""Ready-made reports over a folder of tables, one function per question.

Every function takes a Spark session and the folder holding the Parquet
tables (``ngram_lines``, ``stop_words``, ``saved_counts``, ``model_lines``,
``prefix_requests``, ``documents``) and returns a DataFrame.  Jobs that write
files write them under a fresh folder inside the session's checkpoint
directory (``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators import lookup
from heldout.operators.estimation import (
    class_statistics,
    class_table,
    corpus_size,
    deleted_estimate,
    held_out_pairs,
    section_counts,
    total_counts,
    assign_probabilities,
    estimate,
)
from heldout.operators.ordering import rank_continuations
from heldout.operators.records import (
    bad_line_reasons,
    filter_malformed,
    parse_records,
    mark_stopwords,
    text_to_ngrams,
    filter_stopwords,
)
from heldout.operators.saved_counts import audit_saved_counts, compare_models
from heldout.operators.sizing import materialize, scratch_path, spread_small_input
from heldout.plans import jobs
from heldout.plans.model import (
    CORPUS,
    DOCUMENT_STOP_WORDS,
    count_trigrams,
    document_counts,
    documents_model,
    kept_records,
    model_from_counts,
    split_records,
    trigram_model as build_trigram_model,
)
from heldout.sources.counts_store import load_counts, load_saved_counts, save_counts
from heldout.sources.model_text import bad_model_lines, read_back_lines, scan_model_tsv

# The published corpus size that the fixed-size estimate uses for every run:
# the Hebrew 3-gram corpus after its stop filter.
PUBLISHED_CORPUS_SIZE = 47_577_291


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder, spread over the cores if its file has few row groups."""
    return spread_small_input(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def saved_half_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved half counts read with their explicit schema."""
    return spread_small_input(load_saved_counts(spark, f"{data_dir.rstrip('/')}/saved_counts.parquet"))


def _lines(spark, data_dir):
    return table(spark, data_dir, "ngram_lines")


def _stops(spark, data_dir):
    return table(spark, data_dir, "stop_words")


def _counts(spark, data_dir) -> DataFrame:
    """Per-corpus trigram counts of the n-gram lines, written once per call."""
    counts = count_trigrams(split_records(_lines(spark, data_dir), _stops(spark, data_dir)))
    return materialize(counts, "counts")


def _model(spark, data_dir, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else _counts(spark, data_dir)
    return model_from_counts(counts, CORPUS)


# Records -------------------------------------------------------------------

def parse_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split into corpus, words, year and count, with ``well_formed``."""
    return parse_records(_lines(spark, data_dir))


def filter_malformed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records only."""
    return filter_malformed(parse_records(_lines(spark, data_dir)))


def filter_stopwords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records without stop words of their corpus."""
    return kept_records(_lines(spark, data_dir), _stops(spark, data_dir))


def split_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records with their repeatable half."""
    return split_records(_lines(spark, data_dir), _stops(spark, data_dir))


def text_to_ngrams_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram records per year of the documents."""
    return text_to_ngrams(table(spark, data_dir, "documents"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become records, with the reason; written aside by the counting job."""
    lines = _lines(spark, data_dir)
    path = scratch_path(spark, "quarantine")
    bad_line_reasons(lines).write.parquet(path)
    return spark.read.parquet(path).select("line_id", "source_file", "value", "reason")


# Counting and estimation ---------------------------------------------------------

def section_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half counts per trigram, zero totals kept."""
    return section_counts(split_records(_lines(spark, data_dir), _stops(spark, data_dir)))


def total_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half counts and total per trigram, zero totals dropped."""
    return total_counts(section_counts(split_records(_lines(spark, data_dir), _stops(spark, data_dir))))


def corpus_size_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus size ``n`` and number of trigrams per corpus."""
    return corpus_size(_counts(spark, data_dir))


def held_out_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trigram and half it occurs in: its count there and in the other half."""
    return held_out_pairs(_counts(spark, data_dir))


def count_of_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram types seen exactly ``r`` times in each half."""
    return class_statistics(held_out_pairs(_counts(spark, data_dir))).select("corpus", "r", "n0", "n1")


def held_out_mass_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other-half mass of the trigrams seen ``r`` times in each half."""
    return class_statistics(held_out_pairs(_counts(spark, data_dir))).select("corpus", "r", "t0", "t1")


def _classes_and_sizes(spark, data_dir, counts=None):
    counts = counts if counts is not None else _counts(spark, data_dir)
    return counts, class_statistics(held_out_pairs(counts)), corpus_size(counts)


def class_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All class statistics, the corpus size and the class probability."""
    _, classes, sizes = _classes_and_sizes(spark, data_dir)
    return class_table(classes, sizes)


def deleted_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probability per corpus and count."""
    _, classes, sizes = _classes_and_sizes(spark, data_dir)
    return deleted_estimate(classes, sizes)


def assign_probabilities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trigram's probability by its total count."""
    counts, classes, sizes = _classes_and_sizes(spark, data_dir)
    return assign_probabilities(counts, deleted_estimate(classes, sizes))


# Models ------------------------------------------------------------------------

def trigram_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked model per corpus; also writes counts and one sorted text file per corpus."""
    model = jobs.trigram_model_job(_lines(spark, data_dir), _stops(spark, data_dir),
                                   scratch_path(spark, "counts"), scratch_path(spark, "model"))
    return model.select("corpus", "w1", "w2", "w3", "r", "p", "rank")


def model_with_fixed_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked model with ``N`` fixed to the published corpus size."""
    model = model_from_counts(_counts(spark, data_dir), CORPUS, n=PUBLISHED_CORPUS_SIZE)
    return model.select("corpus", "w1", "w2", "w3", "r", "p", "rank")


def trigram_model_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with an unseeded coin flip per record, so it changes from run to run."""
    model = build_trigram_model(_lines(spark, data_dir), _stops(spark, data_dir), coin_flip=True)
    return model.select("corpus", "w1", "w2", "w3", "r", "p", "rank")


def documents_trigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked model of all documents as one corpus."""
    model = documents_model(table(spark, data_dir, "documents"))
    return model.select("w1", "w2", "w3", "r", "p", "rank")


def per_language_trigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked model per document language (a null language is a group)."""
    model = documents_model(table(spark, data_dir, "documents"), by=("lang",))
    return model.select("lang", "w1", "w2", "w3", "r", "p", "rank")


def order_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model in global order with rank within prefix and position within corpus."""
    counts, classes, sizes = _classes_and_sizes(spark, data_dir)
    model = assign_probabilities(counts, deleted_estimate(classes, sizes))
    return rank_continuations(model, CORPUS, position="position").select(
        "corpus", "w1", "w2", "w3", "r", "p", "rank", "position")


def order_model_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the global order, with words compared by UTF-16 code units."""
    counts, classes, sizes = _classes_and_sizes(spark, data_dir)
    model = assign_probabilities(counts, deleted_estimate(classes, sizes))
    return rank_continuations(model, CORPUS, position="position", utf16=True).select(
        "corpus", "w1", "w2", "w3", "r", "p", "rank", "position")


# Jobs ------------------------------------------------------------------------

def count_trigrams_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting step: quarantine bad lines, write the counts, return them."""
    return jobs.count_trigrams_job(_lines(spark, data_dir), _stops(spark, data_dir),
                                   scratch_path(spark, "counts"), scratch_path(spark, "quarantine"))


def count_trigrams_strict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting that fails on a kept record with a bad count."""
    return jobs.count_trigrams_strict(_lines(spark, data_dir), _stops(spark, data_dir))


def estimate_probabilities_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimation from saved half counts; writes model part files."""
    saved = saved_half_counts(spark, data_dir)
    return jobs.estimate_probabilities_job(saved, scratch_path(spark, "model-parts"))


def order_model_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering step over a published model text; writes one sorted file."""
    return jobs.order_model_job(table(spark, data_dir, "model_lines"), scratch_path(spark, "ordered"))


def counts_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts written with their schema and read back."""
    counts = count_trigrams(split_records(_lines(spark, data_dir), _stops(spark, data_dir)))
    path = scratch_path(spark, "counts")
    save_counts(counts, path)
    return load_counts(spark, path)


def export_ordered_model_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model written as ordered part files per corpus, read back with line numbers."""
    from heldout.sources.model_text import write_model_text
    counts, classes, sizes = _classes_and_sizes(spark, data_dir)
    model = assign_probabilities(counts, deleted_estimate(classes, sizes))
    path = scratch_path(spark, "model-parts")
    write_model_text(model, path, single_file=False, by=CORPUS)
    return _parts_rows(read_back_lines(spark, path, by=CORPUS))


def _parts_rows(back: DataFrame) -> DataFrame:
    fields = F.split(F.col("value"), "\t", -1)
    words = F.split(F.get(fields, 0), " ", -1)
    return back.select("corpus", F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"),
                       F.get(words, 2).alias("w3"), F.get(fields, 1).cast("double").alias("p"),
                       "line_no")


def sink_model_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved-counts model written as one text file and read back line by line."""
    from heldout.sources.model_text import write_model_text
    from heldout.operators.saved_counts import saved_totals
    from heldout.operators.estimation import estimate
    model = estimate(saved_totals(saved_half_counts(spark, data_dir)), by=())
    path = scratch_path(spark, "model-file")
    write_model_text(model, path, single_file=True)
    back = read_back_lines(spark, path)
    fields = F.split(F.col("value"), "\t", -1)
    words = F.split(F.get(fields, 0), " ", -1)
    return back.select("line_no", F.col("value").alias("line"), F.get(words, 0).alias("w1"),
                       F.get(words, 1).alias("w2"), F.get(words, 2).alias("w3"),
                       F.get(fields, 1).cast("double").alias("p"))


def scan_model_tsv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines of a published model as typed rows."""
    return scan_model_tsv(table(spark, data_dir, "model_lines"))


def quarantine_bad_model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published model lines that cannot be read or are not probabilities."""
    return bad_model_lines(table(spark, data_dir, "model_lines"))


def merge_new_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved counts with the counts of the n-gram lines merged in, by trigram."""
    saved = saved_half_counts(spark, data_dir)
    return jobs.merge_new_counts_job(saved, None, _lines(spark, data_dir), _stops(spark, data_dir),
                                     scratch_path(spark, "merged"), scratch_path(spark, "merged-lines"))


def incremental_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole model re-estimated and reordered over the merged counts."""
    merged = merge_new_counts(spark, data_dir)
    model = jobs.incremental_model(merged, scratch_path(spark, "updated-model"))
    return model.select("w1", "w2", "w3", "r", "p", "rank")


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rebuilt model (from saved counts) against the published one, trigram by trigram."""
    from heldout.operators.saved_counts import saved_totals
    from heldout.operators.estimation import estimate
    old = lookup.stored_probabilities(scan_model_tsv(table(spark, data_dir, "model_lines")))
    new = estimate(saved_totals(saved_half_counts(spark, data_dir)), by=())
    return compare_models(old, new)


def audit_saved_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved-count trigrams with repeats, zero rows or several batches."""
    return audit_saved_counts(saved_half_counts(spark, data_dir))


# Next words --------------------------------------------------------------------

def next_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefix's ranked continuations with the number of continuations."""
    return lookup.next_words(estimate(_counts(spark, data_dir)))


def next_words_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest continuations of every prefix."""
    return lookup.top_k(_model(spark, data_dir), 5).select("corpus", "w1", "w2", "w3", "p", "rank")


def next_words_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prefix request answered with its ``k`` likeliest next words."""
    requests = table(spark, data_dir, "prefix_requests")
    return lookup.answer_from_model(estimate(_counts(spark, data_dir)), requests)


def prefix_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prefix: continuations, total count, summed ``p`` and the likeliest next word."""
    counts, classes, sizes = _classes_and_sizes(spark, data_dir)
    return lookup.prefix_summary(assign_probabilities(counts, deleted_estimate(classes, sizes)))


def model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered from the published model without rebuilding it."""
    rows = scan_model_tsv(table(spark, data_dir, "model_lines"))
    return lookup.lookup_stored(rows, table(spark, data_dir, "prefix_requests"))


# Diagnostics ---------------------------------------------------------------------


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage of the model build, per corpus."""
    lines = _lines(spark, data_dir)
    parsed = mark_stopwords(parse_records(lines), _stops(spark, data_dir))
    valid = F.col("well_formed") & F.col("occurrences").isNotNull()
    by_corpus = parsed.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if("well_formed").alias("well_formed"),
        F.count_if(valid).alias("valid_count"),
        F.count_if(valid & ~F.col("has_stop_word")).alias("kept"))
    counts, classes, sizes = _classes_and_sizes(spark, data_dir)
    model = assign_probabilities(counts, deleted_estimate(classes, sizes))
    per_model = model.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("model"), F.count_if(F.col("p") == 0.0).alias("zero_p"))
    per_counts = counts.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("trigrams"),
        (F.count_if(F.col("r0") > 0) + F.count_if(F.col("r1") > 0)).alias("held_out_pairs"))
    per_classes = classes.groupBy("corpus").agg(F.count(F.lit(1)).alias("classes"))
    facts = by_corpus
    for part in (per_counts, per_classes, per_model):
        facts = facts.join(part, "corpus", "left")
    stages = ["input", "well_formed", "valid_count", "kept", "trigrams",
              "held_out_pairs", "classes", "model", "zero_p"]
    pairs = ", ".join(f"'{s}', CAST(coalesce({s}, 0) AS BIGINT)" for s in stages)
    return facts.select("corpus", F.expr(f"stack({len(stages)}, {pairs}) AS (stage, n_rows)"))
