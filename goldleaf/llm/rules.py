"""Quality rules: a table of thresholds, compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: The most common function words of some languages.
STOP_WORDS = {
    "en": "the of and to in that is was for it with as be this",
    "de": "der die das und zu den von mit für nicht auf ein eine ist im dem des sich",
    "fr": "le la les de et des en un une que qui dans est pour par sur du au ce pas",
    "es": "el los las y que en un una por con no del se al lo su para es",
    "it": "il di che è e non per con del della sono una",
    "pt": "o a os as de que e do da em um uma não com para",
    "nl": "de het een en van is dat op te niet voor met",
    "pl": "i w na z się nie że do to jest jak o",
    "ru": "и в не на с что по как это к из у он",
    "el": "και το να η ο της του την με για από στο είναι",
}
EVERY_STOP_WORD = sorted({word for words in STOP_WORDS.values() for word in words.split()})


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure``, SQL over the measures below, lies within the bounds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = [
    Rule("too_few_words", "n_words", least=10),
    Rule("repeated_passages", "100 * n_repeat_words - 20 * n_words", most=0),
]
#: Bounds that ordinary prose of any length keeps by a wide margin.
RULES = [
    Rule("word_length", "word_chars / nullif(n_words, 0)", least=2, most=15),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", most=0.25),
    Rule("stop_words", "if(q_known, (n_stop_words + 0.5) / nullif(n_words, 0), null)", least=0.02),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.5),
]


def measures(text: str = "text") -> list[dict[str, Column]]:
    """The columns that the rules read, in steps that each build on the ones before."""
    # A window's hash is put together from those of its first two, first four and last words.
    joined = lambda of, with_, by: F.transform(of, lambda h, i: F.xxhash64(h, F.get(with_, i + by)))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    numbered = F.sort_array(F.transform("q_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hash_at = lambda i: F.get("q_sorted", i)["h"]
    twice = F.filter("q_sorted", lambda x, i: (x["h"] == F.when(i > 0, hash_at(i - 1))) | (x["h"] == hash_at(i + 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return [
        {"q_words": F.array_remove(F.split(F.col(text), SPACES), ""), "q_lines": lines},
        {"q_hashes": F.transform("q_words", lambda w: F.xxhash64(w))},
        {"q_pairs": joined("q_hashes", "q_hashes", 1)},
        {"q_fours": joined("q_pairs", "q_pairs", 2)},
        {"q_windows": joined(F.slice("q_fours", 1, F.greatest(F.size("q_words") - (WINDOW - 1), F.lit(0))), "q_hashes", 4)},
        {"q_sorted": F.when(F.size(F.array_distinct("q_windows")) < F.size("q_windows"), numbered).otherwise(none)},
        {
            "n_words": F.size("q_words").cast("long"),
            "word_chars": F.length(F.array_join("q_words", "")).cast("long"),
            "n_symbols": F.regexp_count(F.col(text), F.lit("[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("q_lines").cast("long"),
            "n_dup_lines": (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long"),
            "n_repeat_words": covered,
            "n_stop_words": F.size(F.filter("q_words", lambda w: w.isin(EVERY_STOP_WORD))).cast("long"),
        },
    ]


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words"]


def failures(rules: list[Rule]) -> Column:
    """The names of the rules that a row breaks; a measure that can't be computed breaks none."""
    outside = lambda r: F.coalesce(F.expr(" OR ".join(f"({r.measure}) {op} {bound}" for op, bound in (("<", r.least), (">", r.most)) if bound is not None)), F.lit(False))
    return F.array_compact(F.array(*[F.when(outside(r), F.lit(r.name)) for r in rules]))


def judge(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents with ``quality``: their measures, ``base_failed``, ``failed`` (names of rules) and ``kept``.

    A null or empty text has no words and fails.  Every row is judged by
    itself, so repeated rows and ties are judged alike, and very long texts whole.
    Function words are asked for only where ``lang`` is null, absent or a language of
    STOP_WORDS.  All columns are returned.  A column named quality is replaced.
    """
    row = [c for c in docs.columns if c.lower() != "quality"]
    language = [docs[c] for c in docs.columns if c.lower() == "lang"]
    known = F.coalesce(F.lower(F.substring(language[0].cast("string"), 1, 2)).isin(list(STOP_WORDS)), F.lit(True)) if language else F.lit(True)
    out = docs.select(F.struct(*[docs[c] for c in row]).alias("q_row"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("q_text"), known.alias("q_known"))
    for step in measures("q_text"):
        out = out.withColumns(step)
    # Generated columns, so that Spark doesn't compute the measures anew within each later filter.
    out = out.select("q_row", "q_known", F.inline(F.array(F.struct(*MEASURES))))
    out = out.select("q_row", *MEASURES, failures(BASE_RULES).alias("q_base"), failures(rules).alias("q_more"))
    verdict = F.struct(*MEASURES, (F.size("q_base") > 0).alias("base_failed"), F.concat("q_base", "q_more").alias("failed"), (F.size("q_base") + F.size("q_more") == 0).alias("kept"))
    return out.select(*[F.col("q_row")[c].alias(c) for c in row], verdict.alias("quality"))
