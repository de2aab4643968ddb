"""Find credentials in texts, with a random forest to remove false positives.

Patterns first pick candidates: values assigned to names like ``password``,
well-known key shapes and long mixed strings.  Many of them are harmless, so a
random forest trained on labelled findings judges each by its length, its
character transitions, how much of it is dictionary words, the path it comes
from and the words before it.  The dictionary is learned from the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.operators.sizing import materialize

#: Values given to a name, such as ``password=...`` or ``"token": "..."``.
ASSIGNED = r"[=:] ?[\"']?([^\s\"'=<>:,;]{8,})"
#: Known key shapes, and long strings with a digit.
SHAPED = "|".join([
    r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    r"\b(?=[\w/+-]{16})(?=[A-Za-z_/+-]*[0-9])[\w/+-]{16,}={0,2}",
])
#: Characters before a candidate that are looked at.
BEFORE = 40
TELLING = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|auth|credential)\W*(?:is|as|=|:)?\W*$"
HARMLESS = r"(?i)(example|sample|dummy|placeholder|your|test|fake|commit|sha|checksum|uuid|hash)"
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
#: Words of placeholders and code that prose may lack.
CODE_WORDS = ["password", "secret", "token", "example", "change", "changeme", "your", "here", "test", "value", "user", "name", "config",
              "default", "string", "null", "true", "false", "none", "http", "https", "file", "path", "data"]
#: Words of a candidate that are looked up, in lower case: runs of letters of one case, or with a capital first.
WORD = "[A-Z]?[a-z]{3,}|[A-Z]{4,}"
#: The share of all texts that hold a dictionary word, at least.
WORD_SHARE = 0.0005

FEATURES = ["length", "transitions", "digits", "distinct", "covered", "telling", "harmless", "test_path"]
#: Labelled findings to learn from, at most.
TRAINING_ROWS = 50_000


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str | None = None) -> DataFrame:
    """``(doc_id, finding, value, before, path)``: each distinct candidate of a text and what stands before it.

    ``finding`` numbers a document's candidates in text order.  Texts without
    candidates, null texts included, give no row; repeated rows repeat theirs.
    """
    text = F.col(text_col)
    values = F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)),
                                       F.regexp_extract_all(text, F.lit(SHAPED), F.lit(0))))

    def found(value: Column) -> Column:
        at = F.call_function("locate", value, text)
        start = F.greatest(at - BEFORE, F.lit(1))
        return F.struct(at.alias("at"), value.alias("value"), F.substring(text, start, at - start).alias("before"))

    path = F.lit("") if path_col is None else F.coalesce(F.col(path_col).cast("string"), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), path.alias("path"),
                        F.posexplode(F.array_sort(F.transform(values, found))))
            .select("doc_id", F.col("pos").alias("finding"), "col.value", "col.before", "path"))


@dataclass(frozen=True)
class SecretFilter:
    """What was learned to tell credentials from harmless values."""

    forest: PipelineModel | None  # None if there was nothing to learn from
    words: DataFrame  # the dictionary


def learn_words(docs: DataFrame, text_col: str = "text", share: float = WORD_SHARE) -> DataFrame:
    """``(word)``: words of four letters or more that at least ``share`` of all texts hold, and those of code.

    So there are at most ``1 / share`` times as many as an average text has
    different words.  Every text counts a word once.
    """
    held = F.array_distinct(F.filter(F.split(F.lower(F.col(text_col)), "[^a-z]+"), lambda w: F.length(w) >= 4))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    least = docs.agg(F.greatest(F.count("*") * share, F.lit(2.0)).alias("least"))
    common = counts.join(F.broadcast(least), F.col("n") >= F.col("least")).select("word")
    return materialize(common.union(docs.sparkSession.createDataFrame([(w,) for w in CODE_WORDS], "word string")).distinct(), "dictionary")


def with_features(findings: DataFrame, words: DataFrame) -> DataFrame:
    """``findings`` with the numbers that the forest judges by."""
    value, length = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    change = F.lit(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])")
    parts = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all("value", F.lit(WORD), F.lit(0))).alias("part"))
    covered = (parts.withColumn("word", F.lower("part")).join(words, "word").groupBy(F.col("value").alias("of"))
               .agg(F.sum(F.length("word")).alias("known")))
    rows = findings.join(covered, value == F.col("of"), "left")
    return rows.withColumns({
        "length": F.length(value).cast("double"),
        "transitions": F.size(F.regexp_extract_all(value, change, F.lit(0))) / length,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "covered": F.coalesce("known", F.lit(0)) / length,
        "telling": F.col("before").rlike(TELLING).cast("double"),
        "harmless": F.concat_ws(" ", "before", "value").rlike(HARMLESS).cast("double"),
        "test_path": F.col("path").rlike(TEST_PATH).cast("double"),
    }).drop("of", "known")


def train_filter(labelled: DataFrame, words: DataFrame, label_col: str = "secret", trees: int = 40, seed: int = 7) -> SecretFilter:
    """A filter from findings marked 1 (a credential) or 0 (harmless).

    Takes at most ``TRAINING_ROWS`` of them, picked by a hash of the finding.
    """
    rows = (with_features(labelled.filter(F.col(label_col).isin(0, 1)).withColumn("mark", F.col(label_col).cast("double")), words)
            .orderBy(F.xxhash64("doc_id", "value"), "doc_id", "finding").limit(TRAINING_ROWS))
    rows = materialize(rows.select("mark", *FEATURES), "labelled-findings")  # each tree level reads them again
    if rows.isEmpty():
        return SecretFilter(None, words)
    forest = RandomForestClassifier(labelCol="mark", featuresCol="features", numTrees=trees, maxDepth=6, seed=seed)
    return SecretFilter(Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows), words)


def judge(findings: DataFrame, learned: SecretFilter) -> DataFrame:
    """``findings`` with ``probability`` of being a credential and ``is_secret`` from one half on.

    If nothing could be learned, nothing is taken for harmless.
    """
    if learned.forest is None:
        return findings.withColumns({"probability": F.lit(1.0), "is_secret": F.lit(True)})
    judged = learned.forest.transform(with_features(findings, learned.words))
    # A forest that has seen one mark only still has a probability for both.
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select(*findings.columns, F.coalesce(chance, F.lit(0.0)).alias("probability"), (F.col("prediction") == 1).alias("is_secret"))
