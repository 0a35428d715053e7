"""Quality by perplexity under a Kneser-Ney model of trusted text."""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.arrays import ranges, words_at
from goldleaf.llm.tables import written
from goldleaf.llm.tokens import parts_of

ORDER = 5
SYMBOLS = 64
BITS = 6
BLANK, AGAIN, NONE = 26, 31, 255
#: A document is worse than trusted ones if its perplexity is above this quantile of theirs.  Of 298 bad and 1681 good
#: documents that had no part in model or thresholds, 0.99 misjudged the fewest: 24 and 15 (0.98: 17 and 27, 0.995: 35 and 13).
QUANTILE = 0.99
#: Counts of small corpora can ask for no discount at all, which would leave nothing for what wasn't seen.
LEAST_DISCOUNT = 0.1
SLICE = 1 << 22
#: So many neighbouring ids make a block, for which n-grams are looked up together.
BLOCK = 8192


def _symbols() -> np.ndarray:
    """The symbol of each byte.

    Small letters and the blank are symbols; capitals, digits, punctuation and other signs one each.  Other scripts' letters
    are told apart by the low five bits of their later bytes, which capitals share with small letters in Latin, Greek and Cyrillic.
    """
    table = np.full(256, NONE, np.uint8)
    table[:128] = 30
    table[128:192] = 32 + np.arange(64) % 32
    for chars, first, step in ((string.ascii_lowercase, 0, 1), (string.whitespace, BLANK, 0), (string.ascii_uppercase, 27, 0), (string.digits, 28, 0), (".,;:!?'\"()-", 29, 0)):
        for i, c in enumerate(chars):
            table[ord(c)] = first + i * step
    return table


SYMBOL = _symbols()


def symbols_of(text: str) -> np.ndarray:
    """A text's symbols, where a word that repeats the one before is the single symbol AGAIN.

    Letters alone can't show such repeats, as each copy is spelled like a word.  Words
    count as equal if their length, first eight and last eight bytes are.
    """
    data = np.frombuffer(text.encode() + b" " * 8, np.uint8)
    found = SYMBOL[data]
    edges = np.flatnonzero(np.diff(found != BLANK, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    eight, length = words_at(data), ends - starts
    own = np.uint64(2**64 - 1) >> (64 - 8 * np.minimum(length, 8)).astype(np.uint64)
    marks = np.stack([length.astype(np.uint64), eight[starts] & own, eight[np.maximum(ends - 8, starts)] & own])
    again = np.flatnonzero((marks[:, 1:] == marks[:, :-1]).all(axis=0)) + 1
    found[ranges(starts[again], length[again])] = NONE
    found[starts[again]] = AGAIN
    found = found[:-8]
    return found[found != NONE]


def ngrams(texts: list[str]) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """The number of each symbol with those before it, in slices, and where texts end; a text begins after blanks."""
    blank = np.full(ORDER - 1, BLANK, np.uint8)
    data = [np.concatenate([blank, symbols_of(t)]) for t in texts]
    ends = np.cumsum([len(d) for d in data])
    symbols = np.concatenate([*data, blank])

    def slices() -> Iterator[np.ndarray]:
        for i in range(0, int(ends[-1]), SLICE):
            n = min(SLICE, int(ends[-1]) - i)
            numbers = symbols[i : i + n].astype(np.uint32)
            for k in range(1, ORDER):
                numbers = numbers << np.uint32(BITS) | symbols[i + k : i + k + n]
            yield numbers

    return slices(), ends


def lookup(known: np.ndarray, log_p: np.ndarray, places: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """What gives the log_p of any of the sorted ``known`` n-grams, from a table with a row for each context.

    ``places``, which has a number for every possible context, serves one lookup after another.
    """
    contexts = known >> np.uint32(BITS)
    row = np.cumsum(np.diff(contexts, prepend=contexts[:1]) != 0)
    places[contexts] = row
    table = np.zeros((row[-1] + 1, SYMBOLS), np.float32)
    table[row, known % SYMBOLS] = log_p
    return lambda numbers: table.ravel()[places[numbers >> np.uint32(BITS)] * SYMBOLS + numbers % np.uint32(SYMBOLS)]


def log_likelihoods(texts: list[str], log_p: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of log_p over each text's n-grams, and their number."""
    parts, ends = ngrams(texts)
    size = np.diff(ends, prepend=0) - (ORDER - 1)
    # The last numbers of a text's stretch belong to the blanks before the next.
    first = ends - size - (ORDER - 1)
    edges = np.stack([first, first + size])
    up_to, total, at = np.zeros(edges.shape), 0.0, 0
    for part in parts:
        sums = total + np.cumsum(log_p(part), dtype=np.float64)
        here = (edges > at) & (edges <= at + len(part))
        up_to[here] = sums[edges[here] - at - 1]
        total, at = sums[-1], at + len(part)
    return up_to[1] - up_to[0], size


def distinct_ngrams(texts: list[str], trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, and how often each occurs in those that the model is trained on."""
    keys, counts = [], []
    for learn in (True, False):
        chosen = [t for t, own in zip(texts, trains, strict=True) if own == learn]
        for part in ngrams(chosen)[0] if chosen else ():
            found, n = np.unique(part, return_counts=True)
            keys.append(found)
            counts.append(n * learn)
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def probabilities(counts: DataFrame) -> DataFrame:
    """(ngram, p): each last symbol's probability after the others, by interpolated modified Kneser-Ney smoothing.

    ``counts`` (ngram, n) has a row for each n-gram that is asked for or was
    trained on.  Lower orders count after how many symbols something occurs
    rather than how often.  A context has SYMBOLS rows at most, so no key of the
    windows and joins is a hot one.
    """
    levels = [written(counts, "ngrams-whole")]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("ngram").bitwiseAND((1 << BITS * order) - 1)
        levels.append(written(levels[-1].groupBy(shorter.alias("ngram")).agg(F.count_if(F.col("n") > 0).alias("n")), "ngrams-shorter"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        discount = discounts(level)
        context = Window.partitionBy(F.shiftright("ngram", BITS))
        rows = level.withColumns({"total": F.sum("n").over(context), "left": F.sum(discount).over(context)})
        if lower is None:
            rows = rows.withColumn("p_lower", F.lit(1 / SYMBOLS))
        else:
            shorter = F.col("ngram").bitwiseAND((1 << BITS * (order - 1)) - 1)
            rows = rows.join(lower.select(F.col("ngram").alias("suffix"), F.col("p").alias("p_lower")), shorter == F.col("suffix"))
        known = (F.col("n") - discount + F.col("left") * F.col("p_lower")) / F.col("total")
        lower = written(rows.select("ngram", F.when(F.col("total") > 0, known).otherwise(F.col("p_lower")).alias("p")), "ngrams-scored")
    return lower


def discounts(level: DataFrame) -> Column:
    """What is taken off a count n: more from 2 and from 3 or above than from 1, by how many n-grams occur once to four times."""
    n = [max(1, x) for x in level.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()]
    y = n[0] / (n[0] + 2 * n[1])
    once, twice, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], LEAST_DISCOUNT), float(k)) for k in (1, 2, 3))
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept) of every row.

    Documents that ``labels`` (doc_id, quality) gives quality 1 are trusted.  One
    half of them trains the model, the other, which it hasn't seen, sets the
    thresholds.  A document is kept if its perplexity, by symbol, isn't above the
    QUANTILE of trusted documents of its language.  Where these are too few to have
    documents above it, that of all languages holds if it is higher.

    Counts of n-grams are tables that grow with the corpus.  Each block of BLOCK
    neighbouring ids asks for its different n-grams once; these are joined with
    the counts, and the answers meet the block's texts again.  Tables whose files
    aren't in the order of ids ask more often, with the same results.

    Without trusted documents every one is kept.  A null or empty text has
    perplexity null and isn't kept.  Repeated rows give repeated rows; other
    columns are ignored.
    """
    block = F.coalesce(F.floor(F.col("doc_id") / BLOCK), -1 - F.pmod(F.xxhash64("text"), F.lit(BLOCK)))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["lang"].cast("string").alias("lang"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("block", block.cast("long"))
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("trusted")).distinct()
    good = written(good.withColumn("trains", F.pmod(F.xxhash64("trusted", F.lit("half")), F.lit(2)) == 0), "trusted-ids")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, trains = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "trains"))
            for nth in np.unique(blocks):
                at = np.flatnonzero(blocks == nth)
                found, n = distinct_ngrams(batch.column("text").take(pa.array(at)).to_pylist(), trains[at])
                yield pa.record_batch([pa.array(np.full(len(found), nth)), pa.array(found.astype(np.int32)), pa.array(n)], ["block", "ngram", "n"])

    # A short row for each block, at most BLOCK places long, so that texts rarely have to be shuffled for this join.
    place = lambda of: F.pmod(F.col(of), F.lit(BLOCK)).cast("short")
    training = good.where("trains").groupBy(F.floor(F.col("trusted") / BLOCK).alias("of")).agg(F.collect_set(place("trusted")).alias("places"))
    marked = rows.join(written(training, "training-blocks"), F.col("block") == F.col("of"), "left")
    marked = marked.select("block", "text", F.coalesce(F.array_contains("places", place("doc_id")), F.lit(False)).alias("trains"))
    wanted = written(marked.mapInArrow(asked, "block long, ngram int, n long"), "ngrams-asked")
    scored_ngrams = probabilities(wanted.groupBy("ngram").agg(F.sum("n").alias("n")))
    # Dealt out by n-gram, as the join needs it, a block's repeated questions meet without a further shuffle.
    questions = wanted.select("block", "ngram").repartition("ngram").distinct()
    answers = questions.join(scored_ngrams, "ngram").select("block", "ngram", F.log("p").cast("float").alias("log_p"))

    def deflated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([zlib.compress(t.as_py().encode(), 1) for t in batch.column("text")], pa.binary())
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "lang", "block")), texts], ["doc_id", "lang", "block", "deflated"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known, log_p, look = None, [], [], None
        places = np.zeros(SYMBOLS ** (ORDER - 1), np.int32)
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
            for start, stop in pairwise(cuts):
                if blocks[start] != block:
                    block, known, log_p, look = blocks[start], [], [], None
                rows = batch.slice(start, stop - start)
                answer = rows.filter(rows.column("ngram").is_valid())
                known.append(answer.column("ngram").to_numpy(zero_copy_only=False).astype(np.uint32))
                log_p.append(answer.column("log_p").to_numpy(zero_copy_only=False).astype(np.float32))
                if len(answer) == len(rows):
                    continue
                look = look or lookup(np.concatenate(known), np.concatenate(log_p), places)
                for part in parts_of(rows.slice(len(answer))):
                    sums, size = log_likelihoods([zlib.decompress(t.as_py()).decode() for t in part.column("deflated")], look)
                    values = pa.array(np.exp(-sums / np.maximum(size, 1)), mask=size == 0)
                    yield pa.record_batch([part.column("doc_id"), part.column("lang"), values], ["doc_id", "lang", "perplexity"])

    # Texts are most of what is shuffled here, so they go compressed.
    sent = rows.mapInArrow(deflated, "doc_id long, lang string, block long, deflated binary")
    # In every task a block's answers come before its texts, in order.
    dealt = sent.unionByName(answers, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("deflated").isNotNull(), "ngram")
    scores = written(dealt.mapInArrow(scored, "doc_id long, lang string, perplexity double"), "perplexity")
    known = scores.join(good.where("NOT trains"), F.col("doc_id") == F.col("trusted"), "left_semi")
    of_all = known.agg(F.percentile_approx("perplexity", QUANTILE, 10_000).alias("of_all"))
    by_language = known.groupBy(F.col("lang").alias("in")).agg(F.percentile_approx("perplexity", QUANTILE, 10_000).alias("own"), F.count("perplexity").alias("n"))
    out = scores.join(by_language, F.col("lang").eqNullSafe(F.col("in")), "left").join(F.broadcast(of_all))
    enough = F.col("n") * (1 - QUANTILE) >= 1
    out = out.withColumn("threshold", F.when(enough, F.col("own")).otherwise(F.greatest("own", "of_all")))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return out.select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))
