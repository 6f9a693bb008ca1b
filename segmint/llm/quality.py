"""Text quality by a language model of trusted documents and by words of toxic ones.

The model is an interpolated modified Kneser-Ney model over the last few bytes of UTF-8,
so it tells characters of every script apart. N-grams are counted in a table with one row
each. Their probabilities come from grouping it by context and joining it with that of the
next shorter n-grams, and reach the documents by a join. The most frequent n-grams, a
bounded number, go to every task instead, so only rare ones are shuffled.

A document is rejected when its average, its least likely passage or its most toxic word
is beyond that of nearly all trusted documents of its language, so neither a bad passage
nor a single slur is lost in a long good text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.row_ids import GIVEN_ID, judged_by_row
from segmint.llm.staging import id_list, staged
from segmint.llm.text_arrays import LOWER, find_words, text_blocks

#: Bytes of an n-gram. Its code holds them in one number, the last byte lowest.
ORDER = 5
#: Models: of the trusted documents of half 0, of half 1 and of both.
MODELS = ("first", "second", "both")
#: N-grams whose costs go to every task, 20 bytes each.
FREQUENT_GRAMS = 1 << 19
#: Different n-grams that a counting task holds before it hands them on.
HELD_GRAMS = 1 << 20
#: The arrays over a block of texts take more room here than elsewhere.
TEXT_BYTES = 1 << 19

#: Share of a language's trusted documents within each of its limits.
QUANTILE = 0.995
#: Trusted documents that a language needs for limits of its own.
LEAST_TRUSTED = 100
#: Averages over fewer bytes than this scatter more by chance than from text to text.
SCATTER_BYTES = 1000
#: Bytes of a passage, and how far apart passages begin.
PASSAGE_BYTES = 50
PASSAGE_STEP = 10
#: Standard errors by which a word's log odds of standing in a toxic document are lowered.
ERRORS = 2.0
#: A word is toxic if it is still this many times as frequent in toxic documents as in trusted ones.
TOXIC_TIMES = 4

#: A-Z to a-z, and ASCII marks to spaces, so that they don't stick to words.
PLAIN = LOWER.copy()
PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = 0x20


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The code of the n-gram that ends at each byte. Each text starts as if after white space."""
    at = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    codes = data.astype(np.int64)
    for back in range(1, ORDER):
        earlier = np.full(len(data), 0x20, np.int64)
        earlier[back:] = data[:-back] if back < len(data) else data[:0]
        earlier[at < back] = 0x20
        codes |= earlier << 8 * back
    return codes


def count_grams(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each n-gram occurs: in all texts (`uses`) and for each of MODELS in the texts it learns from.

    The column `half` is 0 or 1 for texts to learn from, and null for others.
    """
    kind_at = 8 * ORDER

    def summed(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("gram", use_threads=False).aggregate([("n", "sum")]).rename_columns(["gram", "n"])

    def ready(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        grams = counts["gram"].to_numpy()
        counted = pa.table({"gram": grams & ((1 << kind_at) - 1), "half": (grams >> kind_at).astype(np.int32), "n": counts["n"]})
        yield from counted.to_batches(max_chunksize=1 << 16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            half = batch.column(0).fill_null(2).to_numpy().astype(np.int64)
            for first, data, bounds in text_blocks(batch.column(1), TEXT_BYTES):
                kinds = np.repeat(half[first : first + len(bounds) - 1], np.diff(bounds))
                grams, n = np.unique(_grams(data, bounds) | kinds << kind_at, return_counts=True)
                held.append(pa.table({"gram": grams, "n": n}))
                rows += len(grams)
                if rows > 2 * HELD_GRAMS:
                    held = [summed(held)]
                    rows = len(held[0])
                    if rows > HELD_GRAMS:
                        yield from ready(held[0])
                        held, rows = [], 0
        if held:
            yield from ready(summed(held))

    counted = texts.select("half", text).mapInArrow(count, "gram long, half int, n long")
    learnt = {"first": F.col("half") == 0, "second": F.col("half") == 1, "both": F.col("half") < 2}
    return counted.groupBy("gram").agg(F.sum("n").alias("uses"), *[F.sum(F.when(learnt[m], F.col("n")).otherwise(0)).alias(m) for m in MODELS])


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken from counts of one, two and more, by how many n-grams have counts of one to four."""
    n1, n2, n3, n4 = (max(1, n or 0) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(i - (i + 1) * y * b / a, 0.1), i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def kneser_ney(counts: DataFrame, order: int = ORDER, models: tuple[str, ...] = MODELS) -> DataFrame:
    """`counts` with the probability of each n-gram's last byte after the others in place of its count, for each model.

    N-grams with a count of 0 get theirs from shorter ones. Orders below the highest count
    in how many contexts an n-gram occurs. Counts of one, two and more have discounts of
    their own, estimated from the counts of counts.
    """
    counts = staged(counts, f"grams-of-{order}")
    having = counts.agg(*[F.count_if(F.col(m) == i).alias(f"{m}{i}") for m in models for i in range(1, 5)]).first()
    context = Window.partitionBy(F.shiftrightunsigned("gram", 8))
    parts = {}
    for m in models:
        one, two, more = _discounts(*[having[f"{m}{i}"] for i in range(1, 5)])
        n = F.col(m)
        taken = F.when(n == 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)
        total = F.sum(n).over(context)
        parts[f"{m} own"] = F.when(total > 0, (n - taken) / total).otherwise(0.0)
        parts[f"{m} left"] = F.when(total > 0, F.sum(taken).over(context) / total).otherwise(1.0)
    others = [c for c in counts.columns if c not in models]
    own = counts.select(*others, *[part.alias(name) for name, part in parts.items()])
    if order == 1:
        return own.select(*others, *[(F.col(f"{m} own") + F.col(f"{m} left") / 256).alias(m) for m in models])
    suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
    contexts = counts.groupBy(suffix.alias("gram")).agg(*[F.count_if(F.col(m) > 0).alias(m) for m in models])
    shorter = kneser_ney(contexts, order - 1, models).withColumnRenamed("gram", "suffix")
    return own.withColumn("suffix", suffix).join(shorter, "suffix").select(*others, *[(F.col(f"{m} own") + F.col(f"{m} left") * F.col(m)).alias(m) for m in models])


def split_by_use(costs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The most frequent n-grams, at most FREQUENT_GRAMS, and the others."""
    level = F.floor(F.log2("uses") * 8)
    least, room = None, FREQUENT_GRAMS
    for row in sorted(costs.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    frequent = F.lit(False) if least is None else level >= least
    return costs.filter(frequent), costs.filter(~frequent)


def count_documents_with_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """In how many texts of each `half` every word occurs: word (a hash), half, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column(0).to_numpy()
            for first, data, bounds in text_blocks(batch.column(1)):
                words = find_words(PLAIN[data], bounds)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
                order = np.lexsort((words.hashes, owner))
                owner, hashes = owner[order], words.hashes[order]
                new = np.ones(len(order), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
                owner, hashes = half[first + owner[new]], hashes[new]
                for i in (0, 1):
                    found, n = np.unique(hashes[owner == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(n), i, np.int32)), pa.array(n)], ["word", "half", "n"])

    return texts.select("half", text).mapInArrow(count, "word long, half int, n long")


def toxic_words(toxic: DataFrame, trusted: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted word hashes and how toxic each is, from the texts of half 0, of half 1 and of both.

    That is the logarithm of how much more often it stands in toxic than in trusted
    texts, less its likely error. Only words that are TOXIC_TIMES as frequent are listed.
    """
    of_toxic, of_trusted = ({r.half: r["count"] for r in texts.groupBy("half").count().collect()} for texts in (toxic, trusted))
    rows = count_documents_with_words(toxic).withColumn("toxic", F.lit(True)).unionByName(count_documents_with_words(trusted).withColumn("toxic", F.lit(False)))
    uses = [(f"{kind}{i}", F.sum(F.when((F.col("half") == i) & (F.col("toxic") == (kind == "toxic")), F.col("n")).otherwise(0))) for kind in ("toxic", "trusted") for i in (0, 1)]
    words = rows.groupBy("word").agg(*[total.alias(name) for name, total in uses]).filter("toxic0 + toxic1 > 1")

    def evidence(halves: tuple[int, ...]) -> Column:
        bad, good = (sum((F.col(f"{kind}{i}") for i in halves), F.lit(0.5)) for kind in ("toxic", "trusted"))
        all_bad, all_good = (1 + sum(n.get(i, 0) for i in halves) for n in (of_toxic, of_trusted))
        return F.log(bad / all_bad) - F.log(good / all_good) - ERRORS * F.sqrt(1 / bad + 1 / good)

    scored = words.select("word", *[evidence(halves).alias(name) for name, halves in (("first", (0,)), ("second", (1,)), ("both", (0, 1)))])
    least = np.log(TOXIC_TIMES)
    scored = scored.filter(F.greatest("first", "second", "both") > least).toPandas()
    hashes = scored["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    tables = [scored[name].to_numpy(np.float64)[order] for name in ("first", "second", "both")]
    return [(hashes[order][values > least], values[values > least]) for values in tables]


def _highest(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Largest value between each two bounds, 0 where there is none."""
    highest, some = np.zeros(len(bounds) - 1), np.diff(bounds) > 0
    if some.any():
        highest[some] = np.maximum.reduceat(values, bounds[:-1][some])
    return highest


def _steps(sums: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost of every PASSAGE_STEP bytes of each text, from running sums, and where each text's steps begin."""
    step_bounds = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // PASSAGE_STEP))])
    n = np.diff(step_bounds)
    begin = np.arange(step_bounds[-1]) * PASSAGE_STEP + np.repeat(bounds[:-1] - step_bounds[:-1] * PASSAGE_STEP, n)
    return sums[np.minimum(begin + PASSAGE_STEP, np.repeat(bounds[1:], n))] - sums[begin], step_bounds


def _passage_costs(steps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cost of the costliest passage of each text, or of the whole of a shorter one."""
    sums = np.concatenate([[0.0], np.cumsum(steps, dtype=np.float64)])
    begin, width = np.arange(len(steps)), PASSAGE_BYTES // PASSAGE_STEP
    first, end = (np.repeat(b, np.diff(bounds)) for b in (bounds[:-1], bounds[1:]))
    inside = (begin + width <= end) | (begin == first)
    return _highest(np.where(inside, sums[np.minimum(begin + width, end)] - sums[begin], -np.inf), bounds)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


MEASURES = "n_bytes long, total_cost double, passage_cost double, toxicity double"


def score_texts(docs: DataFrame, costs: DataFrame, toxic: list[tuple[np.ndarray, np.ndarray]], text: str = "text") -> DataFrame:
    """Every row's other columns with what is measured over the whole text.

    These are `n_bytes`, `total_cost` (the summed cost of its n-grams), `passage_cost`
    (that of its costliest passage) and `toxicity` (that of its most toxic word, or 0).
    The column `model` says which of MODELS judges the row; `costs` has what each n-gram
    costs in it, and `toxic` its toxic words.
    """
    frequent, rare = split_by_use(costs)
    known = frequent.select("gram", *MODELS).orderBy("gram").toArrow()
    table = docs.sparkSession.sparkContext.broadcast((known["gram"].to_numpy(), np.stack([known[m].to_numpy() for m in MODELS], axis=1), toxic))
    del known
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    others = [c for c in docs.columns if c != text]
    model_at = others.index("model")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, cost, toxic = table.value
        for batch in batches:
            models = batch.column(model_at).to_numpy()
            for begin, data, bounds in text_blocks(batch.column(len(others)), TEXT_BYTES):
                n, model = len(bounds) - 1, models[begin : begin + len(bounds) - 1]
                codes = _grams(data, bounds)
                at = np.minimum(np.searchsorted(grams, codes), max(0, len(grams) - 1))
                missing = np.flatnonzero(grams[at] != codes) if len(grams) else np.arange(len(codes))
                each = cost[at, np.repeat(model, np.diff(bounds))] if len(grams) else np.zeros(len(codes), np.float32)
                each[missing] = 0
                sums = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
                steps, step_bounds = _steps(sums, bounds)

                # Texts with rare n-grams keep the costs of their steps until those are known.
                missing_bounds = np.searchsorted(missing, bounds)
                waits = np.diff(missing_bounds) > 0
                place = (missing - np.repeat(bounds[:-1], np.diff(missing_bounds))) // PASSAGE_STEP
                kept = np.repeat(waits, np.diff(step_bounds))
                kept_bounds = np.concatenate([[0], np.cumsum(np.where(waits, np.diff(step_bounds), 0))])

                words = find_words(PLAIN[data], bounds)
                found, judge = np.zeros(len(words.hashes)), np.repeat(model, np.diff(words.bounds))
                for m, (hashes, evidence) in enumerate(toxic):
                    mine = np.flatnonzero(judge == m)
                    if len(hashes) and len(mine):
                        nearest = np.minimum(np.searchsorted(hashes, words.hashes[mine]), len(hashes) - 1)
                        found[mine] = np.where(hashes[nearest] == words.hashes[mine], evidence[nearest], 0.0)
                measured = np.diff(bounds), sums[bounds[1:]] - sums[bounds[:-1]], _passage_costs(steps, step_bounds), _highest(found, words.bounds)
                waiting = _lists(steps[kept].astype(np.float32), kept_bounds), _lists(codes[missing], missing_bounds), _lists(place.astype(np.int32), missing_bounds)
                columns = [*(c.slice(begin, n) for c in batch.columns[: len(others)]), *map(pa.array, measured), *waiting]
                yield pa.RecordBatch.from_arrays(columns, [*others, "n_bytes", "total_cost", "passage_cost", "toxicity", "steps", "grams", "places"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(others).schema)
    scored = docs.select(*others, text).mapInArrow(score, f"{schema}, {MEASURES}, steps array<float>, grams array<long>, places array<int>")
    scored = staged(scored, "text-scores")
    waiting = scored.filter(F.size("grams") > 0)
    done = scored.filter(F.size("grams") == 0).drop("row", "steps", "grams", "places")
    return done.unionByName(_add_rare(waiting, rare).select(done.columns))


def _add_rare(waiting: DataFrame, costs: DataFrame) -> DataFrame:
    """The texts that wait for their rare n-grams, with the costs of these added."""
    wanted = waiting.select("row", "model", F.explode(F.arrays_zip("grams", "places")).alias("g")).select("row", "model", "g.*").withColumnRenamed("grams", "gram")
    cost = F.element_at(F.array(*MODELS), F.col("model") + 1)
    by_place = wanted.join(costs, "gram").groupBy("row", "places").agg(F.sum(cost).alias("cost"))
    found = by_place.groupBy("row").agg(F.collect_list(F.struct("places", "cost")).alias("found"))
    joined = waiting.drop("grams", "places").join(found, "row").withColumn("places", F.col("found.places")).withColumn("costs", F.col("found.cost")).drop("found")
    names = joined.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, places, costs = (batch.column(names.index(c)) for c in ("steps", "places", "costs"))
            bounds = np.concatenate([[0], np.cumsum(steps.value_lengths().to_numpy())])
            owner = np.repeat(np.arange(len(steps)), places.value_lengths().to_numpy())
            each = steps.flatten().to_numpy().astype(np.float64)
            each[bounds[owner] + places.flatten().to_numpy()] += costs.flatten().to_numpy()
            added = np.bincount(owner, costs.flatten().to_numpy(), len(steps))
            columns = dict(zip(names, batch.columns))
            columns["total_cost"] = pa.array(columns["total_cost"].to_numpy() + added)
            columns["passage_cost"] = pa.array(_passage_costs(each, bounds))
            yield pa.RecordBatch.from_arrays([*columns.values()], names)

    return joined.mapInArrow(add, joined.schema)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity, worst passage and toxicity of every document, their limits, and whether it is `accepted`.

    `labels` (doc_id, quality, toxic) names the trusted documents, quality 1 and not
    toxic, and the toxic ones. `perplexity` is the average over the text; its limit is
    wider for short texts, whose averages scatter. `passage` is how much costlier than
    typical text the costliest passage is. Null text is empty; an empty text has the
    perplexity of typical text and is accepted. A language with few trusted documents,
    null included, is held against the limits of all languages. Without any trusted
    document everything is accepted.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    trusted_ids, toxic_ids = (id_list(labels.filter(kind).select("doc_id")) for kind in ("quality = 1 AND coalesce(toxic, 0) = 0", "toxic = 1"))
    trusted, toxic = (docs.join(ids, "doc_id", "left_semi").withColumn("half", half) for ids in (trusted_ids, toxic_ids))
    marked = docs.join(trusted_ids.withColumn("trusted", F.lit(True)), "doc_id", "left").withColumn("half", F.when(F.col("trusted"), half))
    probabilities = kneser_ney(count_grams(marked))
    costs = staged(probabilities.select("gram", "uses", *[(-F.log(m)).cast("float").alias(m) for m in MODELS]), "gram-costs")

    # Each half is also scored by the model of the other, as texts that a model has not seen.
    unseen = trusted.withColumn("model", 1 - F.col("half")).drop("half")
    scored = score_texts(docs.withColumn("model", F.lit(MODELS.index("both"))).unionByName(unseen), costs, toxic_words(toxic, trusted))
    scored = staged(scored, "all-scores")
    scores = scored.filter(F.col("model") == MODELS.index("both")).drop("model")
    known = scored.filter((F.col("model") != MODELS.index("both")) & (F.col("n_bytes") > 0)).drop("doc_id", "model")
    middle = F.percentile_approx(F.col("total_cost") / F.col("n_bytes"), 0.5, 10_000).alias("middle")
    typical = staged(known.rollup("lang").agg(middle), "typical-costs")
    everywhere = typical.filter("lang IS NULL").select(F.col("middle").alias("all_middle"))
    by_language = typical.filter("lang IS NOT NULL")

    def compared(rows: DataFrame) -> DataFrame:
        """`rows` with how far each lies above the typical text of its language."""
        rows = rows.join(by_language, "lang", "left").join(F.broadcast(everywhere), how="left")
        rows = rows.withColumn("typical", F.coalesce("middle", "all_middle")).withColumn("scatter", F.sqrt(1 + SCATTER_BYTES / F.greatest("n_bytes", F.lit(1))))
        average = F.when(F.col("n_bytes") > 0, F.col("total_cost") / F.col("n_bytes")).otherwise(F.col("typical"))
        passage = F.col("passage_cost") - F.least("n_bytes", F.lit(PASSAGE_BYTES)) * F.col("typical")
        return rows.withColumn("average", average).withColumn("excess", (average - F.col("typical")) / F.col("scatter")).withColumn("passage", passage)

    measures = ["excess", "passage", "toxicity"]
    high = compared(known).rollup("lang").agg(F.count("*").alias("n"), *[F.percentile_approx(m, QUANTILE, 10_000).alias(f"{m}_limit") for m in measures])
    high = staged(high, "limits")
    all_high = high.filter("lang IS NULL").select(*[F.col(f"{m}_limit").alias(f"all_{m}") for m in measures])
    judged = compared(scores).join(high.filter(f"lang IS NOT NULL AND n >= {LEAST_TRUSTED}"), "lang", "left").join(F.broadcast(all_high), how="left")
    limits = {m: F.coalesce(f"{m}_limit", f"all_{m}") for m in measures}
    within = [F.coalesce(F.col(m) <= limit, F.lit(True)) for m, limit in limits.items()]
    return judged.select(
        "doc_id", "lang", F.exp("average").alias("perplexity"), F.exp(F.col("typical") + limits["excess"] * F.col("scatter")).alias("limit"),
        "passage", limits["passage"].alias("passage_limit"), "toxicity", limits["toxicity"].alias("toxicity_limit"),
        ((F.col("n_bytes") == 0) | (within[0] & within[1] & within[2])).alias("accepted"),
    )


def keep_accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents that `classify_quality` rejects.

    Rows that share an id are judged one by one, and its label holds for all of them.
    """

    def keep(docs: DataFrame) -> DataFrame:
        known = labels
        if GIVEN_ID in docs.columns:
            known = labels.withColumnRenamed("doc_id", GIVEN_ID).join(docs.select("doc_id", GIVEN_ID), GIVEN_ID)
        rejected = classify_quality(docs, known).filter("NOT accepted").select("doc_id")
        return docs.join(id_list(rejected), "doc_id", "left_anti").select(docs.columns)

    return judged_by_row(docs, keep)
