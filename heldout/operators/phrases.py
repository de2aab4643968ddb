"""The likeliest phrases after a two-word prefix, exactly, under a Kneser-Ney model.

Every known word can follow every other, so the candidates are the whole
vocabulary raised to the phrase's length.  Two facts keep the search small and
exact:

* Backing off only scales.  After a word pair, a phrase whose first word was
  never seen there has the back-off times its probability after the last word
  alone, and a seen one has at least that.  So a pair needs its seen words and
  the best few phrases of its last word.
* Words never seen next to a given word all follow it in the same order: by
  their own probability times that of their best phrase.  That order is ranked
  once; each word takes its first few ranks that no neighbour of its own holds.

Phrases grow by one word a step, from the end, with a few kept for each word and
pair.  Rows stay in proportion to the pairs and trigrams of the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.lookup import distinct_requests
from heldout.operators.ordering import asc, desc, number_in_order
from heldout.operators.sizing import join_keys_null_safe, materialize
from heldout.operators.smoothing import CORPUS, KneserNey

# Phrases kept for each word and pair, and so the most that a request can get.
MOST = 5


def _longer(word: str) -> Column:
    return F.concat(F.array(word), F.col("phrase")).alias("phrase")


def _best(rows: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """The ``most`` likeliest phrases of each key, ranked; a phrase found twice counts with its larger ``p``."""
    once = rows.groupBy(*keys, "phrase").agg(F.max("p").alias("p"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("p"), "phrase"))
    return once.withColumn("rank", rank).where(F.col("rank") <= most)


def neighbours(model: KneserNey, by: Sequence[str] = CORPUS) -> DataFrame:
    """``(by, w1, w2, next_p, backoff)`` for words seen side by side, where w2 can follow.

    ``next_p`` is the probability of w2 after w1 alone; ``backoff`` is 1 if no
    trigram starts with the two.
    """
    ends = model.pairs.select(*by, F.col("w2").alias("w1"), F.col("w3").alias("w2"), "lower_p")
    seen = ends.unionByName(model.trigrams.select(*by, "w1", "w2", "backoff"), allowMissingColumns=True)
    seen = seen.groupBy(*by, "w1", "w2").agg(F.max("lower_p").alias("lower_p"), F.max("backoff").alias("backoff"))
    seen = join_keys_null_safe(seen, model.words.withColumnRenamed("w3", "w2"), [*by, "w2"], broadcast_small=True)
    seen = join_keys_null_safe(seen, model.middles.withColumnRenamed("w2", "w1"), [*by, "w1"], "left", broadcast_small=True)
    next_p = F.coalesce("lower_p", F.coalesce("spare", F.lit(1.0)) * F.col("word_p"))
    return seen.select(*by, "w1", "w2", next_p.alias("next_p"), F.coalesce("backoff", F.lit(1.0)).alias("backoff"))


def _free_places(contexts: DataFrame, taken: DataFrame, by: Sequence[str], most: int) -> DataFrame:
    """For each context word, the first ``most`` places of the common order that ``taken (by, w1, place)`` leaves.

    The nth taken place has ``place - n`` free ones before it, so the jth free
    place is j plus the number of taken ones with fewer than j before them.
    """
    order = [*[asc(c) for c in by], asc("w1"), asc("place")]
    before = F.col("place") - F.col("n")
    skipped = number_in_order(taken, order, {"n": [*by, "w1"]}).where(before < most).groupBy(*by, "w1").agg(
        F.array(*[F.count_if(before < j) + j for j in range(1, most + 1)]).alias("places"))
    free = join_keys_null_safe(contexts, skipped, [*by, "w1"], "left")
    first = F.array(*[F.lit(j).cast("bigint") for j in range(1, most + 1)])
    return free.select(*by, "w1", "spare", F.explode(F.coalesce("places", first)).alias("place"))


def _after_word(model: KneserNey, contexts: DataFrame, links: DataFrame, tails: DataFrame, shorter: DataFrame,
                by: Sequence[str], most: int) -> DataFrame:
    """The best phrases after each context word alone, one word longer than ``tails`` and ``shorter``.

    ``tails`` holds the best phrases after each pair of ``links``, ``shorter`` those after each word.
    """
    seen = join_keys_null_safe(links, tails.select(*by, "w1", "w2", "phrase", "p"), [*by, "w1", "w2"])
    seen = seen.select(*by, "w1", _longer("w2"), (F.col("next_p") * F.col("p")).alias("p"))

    words = model.words.withColumnRenamed("w3", "w2")
    shorter = shorter.select(*by, F.col("w1").alias("w2"), "phrase", "p")
    scores = join_keys_null_safe(words, shorter.groupBy(*by, "w2").agg(F.max("p").alias("best")), [*by, "w2"])
    scores = scores.withColumn("score", F.col("word_p") * F.col("best"))
    ranked = materialize(number_in_order(scores, [*[asc(c) for c in by], desc("score"), asc("w2")], {"place": by}), "common-order")
    places = ranked.select(*by, "w2", F.col("place").cast("bigint").alias("place"), "word_p")
    taken = join_keys_null_safe(links.select(*by, "w1", "w2"), places.drop("word_p"), [*by, "w2"], broadcast_small=True)
    common = join_keys_null_safe(places, shorter, [*by, "w2"]).select(
        *by, "place", _longer("w2"), (F.col("word_p") * F.col("p")).alias("common_p"))
    free = _free_places(contexts, taken.select(*by, "w1", "place"), by, most)
    rest = join_keys_null_safe(free, common, [*by, "place"], broadcast_small=True)
    rest = rest.select(*by, "w1", "phrase", (F.col("spare") * F.col("common_p")).alias("p"))
    return materialize(_best(seen.unionByName(rest), [*by, "w1"], most), "phrases-after-words")


def _after_pair(pairs: DataFrame, trigrams: DataFrame, tails: DataFrame, after_word: DataFrame,
                by: Sequence[str], most: int) -> DataFrame:
    """The best phrases after each of ``pairs (by, w1, w2, backoff)``; ``trigrams`` are those that start with one."""
    tails = tails.select(*by, F.col("w1").alias("w2"), F.col("w2").alias("w3"), "phrase", F.col("p").alias("tail_p"))
    seen = join_keys_null_safe(trigrams.select(*by, "w1", "w2", "w3", "p"), tails, [*by, "w2", "w3"])
    seen = seen.select(*by, "w1", "w2", _longer("w3"), (F.col("p") * F.col("tail_p")).alias("p"))
    after_word = after_word.select(*by, F.col("w1").alias("w2"), "phrase", "p")
    rest = join_keys_null_safe(pairs.select(*by, "w1", "w2", "backoff"), after_word, [*by, "w2"])
    rest = rest.select(*by, "w1", "w2", "phrase", (F.col("backoff") * F.col("p")).alias("p"))
    return materialize(_best(seen.unionByName(rest), [*by, "w1", "w2"], most), "phrases-after-pairs")


def likeliest_phrases(model: KneserNey, prefixes: DataFrame, length: int = 3, most: int = MOST,
                      by: Sequence[str] = CORPUS) -> DataFrame:
    """``(by, w1, w2, phrase, p, rank)``: the ``most`` likeliest phrases of ``length`` words after each prefix.

    ``prefixes`` has ``w1, w2``; those that start no trigram of a model get
    nothing from it, and null matches nothing.  ``p`` is the product of the
    words' probabilities, each after the two words before it.  Of phrases
    equally likely, the one first in the alphabet comes first.
    """
    asked = model.trigrams.join(prefixes.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
    asked = materialize(asked.select(*by, "w1", "w2", "w3", "p", "backoff"), "asked-trigrams")
    pairs = asked.groupBy(*by, "w1", "w2").agg(F.max("backoff").alias("backoff"))
    last_words = asked.select(*by, F.col("w2").alias("w1")).distinct()

    links, trigrams = materialize(neighbours(model, by), "neighbours"), model.trigrams
    contexts = model.middles.select(*by, F.col("w2").alias("w1"), "spare").unionByName(
        model.words.select(*by, F.col("w3").alias("w1")), allowMissingColumns=True)
    contexts = materialize(contexts.groupBy(*by, "w1").agg(F.coalesce(F.max("spare"), F.lit(1.0)).alias("spare")), "context-words")

    nothing = [F.array().cast("array<string>").alias("phrase"), F.lit(1.0).alias("p")]
    tails, after_word = links.select(*by, "w1", "w2", *nothing), contexts.select(*by, "w1", *nothing)
    for words in range(1, length + 1):
        if words == length:  # only the last words of the prefixes matter from here on
            contexts, links = (join_keys_null_safe(t, last_words, [*by, "w1"], "left_semi") for t in (contexts, links))
        after_word = _after_word(model, contexts, links, tails, after_word, by, most)
        if words == length - 1:
            links, trigrams = (join_keys_null_safe(t, last_words, [*by, "w1"], "left_semi") for t in (links, trigrams))
        if words < length:
            tails = _after_pair(links, trigrams, tails, after_word, by, most)
    return _after_pair(pairs, asked, tails, after_word, by, most)


def complete_phrases(model: KneserNey, requests: DataFrame, by: Sequence[str] = CORPUS) -> DataFrame:
    """Each request's ``k`` likeliest three-word phrases: ``(request_id, by, rank, x1, x2, x3, p)``.

    At most ``MOST`` of them, which is also what a null ``k`` gives; ``k <= 0``
    gives none.  Requests repeated in full are answered once, and every model
    that knows the prefix answers with ranks of its own.
    """
    asked = distinct_requests(requests).select("request_id", "w1", "w2", F.coalesce("k", F.lit(MOST)).alias("k")).where("k > 0")
    phrases = likeliest_phrases(model, asked, 3, MOST, by)
    answers = phrases.join(asked, ["w1", "w2"]).where(F.col("rank") <= F.col("k"))
    return answers.select("request_id", *by, "rank", *[F.col("phrase")[i].alias(f"x{i + 1}") for i in range(3)], "p")
