"""The batch jobs: each reads its inputs, writes its outputs and returns its rows.

The three steps of the model (count, estimate, order) are separate jobs with
a table between each, so any step can be rerun from the previous step's
output.  Output folders must not exist beforehand; a rerun writes to a new
folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.estimation import estimate
from heldout.operators.ordering import rank_continuations
from heldout.operators.records import bad_line_reasons, parse_records, split_corpus
from heldout.operators.saved_counts import combine_batches, merge_counts, saved_totals
from heldout.operators.sizing import materialize
from heldout.operators.smoothing import KneserNey, kneser_ney
from heldout.plans.model import CORPUS, count_trigrams, kept_records, split_records
from heldout.sources.counts_store import load_counts, save_counts
from heldout.sources.ngram_files import list_files, scan_ngram_sequencefile
from heldout.sources.model_text import scan_model_tsv, write_model_text


def count_trigrams_job(lines: DataFrame, stop_words: DataFrame | Iterable[str], counts_path: str,
                       quarantine_path: str, seed: int = 42,
                       by: Sequence[str] = CORPUS) -> DataFrame:
    """Counting step: quarantine bad lines, write per-trigram half counts, return them.

    Malformed lines and lines with a bad count go to ``quarantine_path`` with
    their reason, and contribute nothing; the job never fails on them.  The
    counts (``by, w1, w2, w3, r0, r1, r``; zero totals left out) are written to
    ``counts_path`` and the returned frame reads them back, so a rerun from the
    same lines gives identical counts.
    """
    spark = lines.sparkSession
    bad_line_reasons(lines).write.mode("errorifexists").parquet(quarantine_path)
    counts = count_trigrams(split_records(lines, stop_words, seed, by), by)
    save_counts(counts, counts_path, by)
    return load_counts(spark, counts_path, by)


def count_trigrams_strict(lines: DataFrame, stop_words: DataFrame | Iterable[str], seed: int = 42,
                          by: Sequence[str] = CORPUS) -> DataFrame:
    """Strict counting: a kept record with a bad count stops the job.

    Malformed lines are still dropped silently, and so are bad counts of
    records with a stop word.  The check is a pass of its own: an error raised
    inside the counting could also meet records that the stop list drops.
    """
    kept = kept_records(lines, stop_words, by)
    bad = kept.where(F.col("occurrences").isNull()).select("line_id").first()
    if bad is not None:
        raise ValueError(f"bad count in line {bad.line_id}")
    return count_trigrams(split_corpus(kept, seed), by)


def count_trigrams_strict_job(lines: DataFrame, stop_words: DataFrame | Iterable[str], counts_path: str,
                              seed: int = 42, by: Sequence[str] = CORPUS) -> DataFrame:
    """Strict counting that writes the counts; a bad count ends it before a table appears."""
    save_counts(count_trigrams_strict(lines, stop_words, seed, by), counts_path, by)
    return load_counts(lines.sparkSession, counts_path, by)


def ingest_files_job(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Take new sequence files under ``path`` into a records table, each file once; return the table.

    Usable records go to ``<table>/records``, others with their reason to
    ``<table>/quarantine``, in a folder for each run.  The run's file names are
    listed in ``<table>/taken`` last, and only runs listed there are read: what
    an interrupted run has written is left out, and the next run takes its files.
    """
    taken = f"{table_path}/taken"
    done = spark.read.parquet(taken) if list_files(spark, taken) else spark.createDataFrame([], "run string, file string")
    known = {row.file for row in done.select("file").collect()}  # names only, like the listing itself
    new = [file for file in list_files(spark, path) if file not in known]
    if new:
        run = uuid.uuid4().hex
        lines = materialize(scan_ngram_sequencefile(spark, new, base=path), "new-lines")
        usable = parse_records(lines, keep=("source_file",)).where("well_formed AND occurrences IS NOT NULL")
        usable.drop("well_formed").write.parquet(f"{table_path}/records/run={run}")
        bad_line_reasons(lines).write.parquet(f"{table_path}/quarantine/run={run}")
        spark.createDataFrame([(run, file) for file in new], "run string, file string").coalesce(1).write.mode("append").parquet(taken)
    if not new and not known:
        return parse_records(scan_ngram_sequencefile(spark, []), keep=("source_file",)).drop("well_formed")
    runs = sorted(row.run for row in spark.read.parquet(taken).select("run").distinct().collect())
    return spark.read.parquet(*[f"{table_path}/records/run={run}" for run in runs])


def estimate_probabilities_job(saved: DataFrame, model_path: str) -> DataFrame:
    """Estimation step restarted from saved half counts, as one corpus.

    Exact repeated rows count once, batches add up per trigram, zero totals
    are dropped; the model is written as part files of ``w1 w2 w3 TAB p``
    lines.  Returns ``(w1, w2, w3, r0, r1, r, p)``.
    """
    counts = materialize(saved_totals(saved), "saved-totals")
    model = materialize(estimate(counts, by=(), keep=("r0", "r1")), "probabilities")
    write_model_text(model, model_path, single_file=False)
    return model.select("w1", "w2", "w3", "r0", "r1", "r", "p")


def order_model_job(model_lines: DataFrame, out_path: str) -> DataFrame:
    """Ordering step: read model text, write one sorted text file, return ranked rows.

    Every readable line is kept (repeats and the ``-1.0`` sentinel included).
    Returns ``(line_id, w1, w2, w3, p, rank)``.
    """
    rows = scan_model_tsv(model_lines)
    write_model_text(rows, out_path, single_file=True)
    ranked = rank_continuations(rows, ())
    return ranked.select("line_id", "w1", "w2", "w3", "p", "rank")


def trigram_model_job(lines: DataFrame, stop_words: DataFrame | Iterable[str], counts_path: str,
                      model_path: str, seed: int = 42, n: int | None = None,
                      by: Sequence[str] = CORPUS) -> DataFrame:
    """Lines to a ranked model; writes the counts and one sorted model text file per group."""
    spark = lines.sparkSession
    counts = count_trigrams(split_records(lines, stop_words, seed, by), by)
    save_counts(counts, counts_path, by)
    counts = load_counts(spark, counts_path, by)
    # The files and the ranks read the probabilities again.
    probs = materialize(estimate(counts, by, n), "probabilities")
    write_model_text(probs, model_path, single_file=True, by=by)
    return rank_continuations(probs, by)


def merge_new_counts_job(saved: DataFrame, merged_lines: DataFrame | None, new_lines: DataFrame,
                         stop_words: DataFrame | Iterable[str], out_path: str, ledger_path: str, seed: int = 42) -> DataFrame:
    """Upsert the counts of newly arrived lines into the saved counts.

    ``merged_lines`` lists the ``line_id`` values merged before (or ``None``);
    lines listed there are skipped, so a rerun of the same lines changes
    nothing.  The merged counts go to ``out_path`` and the ids of all lines
    merged so far, now and before, to ``ledger_path``: give that to the next run.
    """
    fresh = new_lines
    if merged_lines is not None:
        fresh = new_lines.join(merged_lines.select("line_id"), "line_id", "left_anti")
    counts = count_trigrams(split_records(fresh, stop_words, seed))
    merged = merge_counts(combine_batches(saved), corpus_free(counts))
    merged.write.mode("errorifexists").parquet(out_path)
    done = fresh.select("line_id")
    if merged_lines is not None:
        done = done.unionByName(merged_lines.select("line_id"))
    done.write.mode("errorifexists").parquet(ledger_path)
    spark = saved.sparkSession
    return spark.read.schema(merged.schema).parquet(out_path)


def corpus_free(counts: DataFrame) -> DataFrame:
    """Half counts per trigram with the corpus ignored (both corpora add)."""
    return counts.groupBy("w1", "w2", "w3").agg(F.sum("r0").cast("bigint").alias("r0"),
                                                F.sum("r1").cast("bigint").alias("r1"))


def incremental_model(merged: DataFrame, model_path: str | None = None) -> DataFrame:
    """Re-estimate and reorder the whole model over merged counts, as one corpus."""
    probs = materialize(estimate(merged.select("w1", "w2", "w3", "r0", "r1", "r"), by=()), "probabilities")
    if model_path is not None:
        write_model_text(probs, model_path, single_file=True)
    return rank_continuations(probs, ())


def kneser_ney_job(counts: DataFrame, model_path: str, by: Sequence[str] = CORPUS) -> KneserNey:
    """Write a Kneser-Ney model's four tables to folders of ``model_path`` and return them as read back.

    ``trigrams`` alone answers for observed trigrams; ``pairs``, ``middles`` and
    ``words`` hold what unseen ones need.
    """
    spark, tables = counts.sparkSession, {}
    for name, table in vars(kneser_ney(counts, by)).items():
        table.write.mode("errorifexists").parquet(f"{model_path}/{name}")
        tables[name] = spark.read.schema(table.schema).parquet(f"{model_path}/{name}")
    return KneserNey(**tables)
