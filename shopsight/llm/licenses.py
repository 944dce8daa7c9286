"""Find the licences that texts name.

Texts are lower-cased and reduced to words with single blanks between them, so
one signature matches whatever marks and line breaks stand in a licence line.
Signatures are regular expressions made from a table of licence names and a few
ways to name a licence, ordered from the most to the least certain.  A
signature is only tried where its keyword occurs.

Detections of one text can overlap: one that lies inside another of the same or
a more certain kind is dropped, so "gnu lesser general public license" doesn't
also count as the general one inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.urls import lower_ascii
from shopsight.sources.tables import read_source

# Phrases that always count, with their labels; no two can overlap.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, keyword that every text with the licence has, and its name as a pattern over words.
LICENSES = [
    ("mit", "mit", "mit|mit expat"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit", "mit 0|mit no attribution"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("bsd-0-clause", "bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2-clause", "bsd", "bsd 2 clause|2 clause bsd|simplified bsd|freebsd"),
    ("bsd-3-clause", "bsd", "bsd 3 clause|3 clause bsd|new bsd|modified bsd"),
    ("bsd-4-clause", "bsd", "bsd 4 clause|4 clause bsd|original bsd"),
    ("bsd", "bsd", "bsd"),
    ("gpl-2", "g", "(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "g", "(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl", "g", "gnu gpl|gpl|gnu general public"),
    ("lgpl-2.1", "l", "(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?2 1(?: only| or later)?"),
    ("lgpl-3", "l", "(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "l", "lgpl|gnu lgpl|gnu lesser general public|gnu library general public"),
    ("agpl-3", "a", "(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl", "a", "agpl|gnu agpl|gnu affero general public"),
    ("fdl", "f", "gfdl|gnu fdl|gnu free documentation"),
    ("mpl-1.1", "m", "(?:mpl|mozilla public license)(?: version)? 1 1"),
    ("mpl-2", "m", "(?:mpl|mozilla public license)(?: version)? 2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public"),
    ("epl-1", "e", "(?:epl|eclipse public license)(?: version| v)? ?v?1(?: 0)?"),
    ("epl-2", "e", "(?:epl|eclipse public license)(?: version| v)? ?v?2(?: 0)?"),
    ("cddl", "c", "cddl(?: 1 [01])?|common development and distribution"),
    ("eupl", "e", "eupl(?: 1 [12])?|european union public"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib|zlib libpng"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "w", "wtfpl|do what the fuck you want to public"),
    ("boost-1", "b", "bsl 1 0|boost software(?: license)?(?: version)?(?: 1 0)?"),
    ("artistic-2", "artistic", "artistic(?: license)? 2 0"),
    ("artistic", "artistic", "artistic|perl artistic"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "p", "psf(?: 2 0)?|python software foundation"),
    ("php-3", "php", "php(?: license)?(?: version)? 3(?: 01?)?"),
    ("ms-pl", "m", "ms pl|microsoft public"),
    ("ms-rl", "m", "ms rl|microsoft reciprocal"),
    ("ofl-1.1", "o", "ofl(?: 1 1)?|sil open font|open font"),
    ("odbl", "o", "odbl(?: 1 0)?|open database"),
    ("odc-by", "o", "odc by(?: 1 0)?|open data commons attribution"),
    ("pddl", "p", "pddl(?: 1 0)?|public domain dedication and"),
    ("cc0", "c", "cc0(?: 1 0)?|cc zero|creative commons zero"),
    ("cc-by-nc-nd", "c", "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "c", "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)(?: [1-4] [05])?"),
    ("cc-by-nc", "c", "(?:cc|creative commons) (?:by nc|attribution non ?commercial)(?: [1-4] [05])?"),
    ("cc-by-nd", "c", "(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    ("cc-by-sa", "c", "(?:cc|creative commons) (?:by sa|attribution share ?alike)(?: [1-4] [05])?"),
    ("cc-by", "c", "(?:cc|creative commons) (?:by|attribution)(?: [1-4] [05])?"),
    ("bigscience-rail", "rail", "(?:bigscience |open ?)rail(?: m)?"),
    ("proprietary", "proprietary", "proprietary"),
]

# Ways to name a licence, from the most certain: score, keyword, and pattern with the name in it.
WAYS = [
    (1.0, "spdx", "spdx licen[sc]e identifier (?:{})"),
    (0.9, "under", "(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of the )?(?:{})(?: international| unported)?(?: licen[sc]e)?"),
    (0.8, "under", "under (?:the |an? )?(?:terms of the )?(?:{})(?: international| unported)? licen[sc]e"),
    (0.7, "copyright", "copyright (?:\\S+ ){{0,8}}(?:{}) licen[sc]e"),
    (0.6, "licen", "(?:{})(?: international| unported)? licen[sc]e"),
]


def _gate() -> str:
    """Matches exactly the texts in which a phrase or a signature does: one search for all of them."""
    names = "|".join(name for _, _, name in LICENSES)
    return f"(?<= )(?:{'|'.join([*PHRASES, *(way.format(names) for _, _, way in WAYS)])})(?= )"


def signatures() -> list[tuple[str, str, str, str, float]]:
    """Label, the two keywords, pattern and score of every signature, the most certain first."""
    return [
        (label, first, second, f"(?<= ){way.format(name)}(?= )", score)
        for score, first, way in WAYS
        for label, second, name in LICENSES
    ]


def _places(text: Column, pattern: Column) -> Column:
    """First and last character of every match, from the lengths of what lies between matches."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)

    def place(size: Column, k: Column) -> Column:
        start = F.aggregate(F.slice(gaps, 1, k + 1), F.lit(0), lambda a, b: a + b) + F.aggregate(
            F.slice(sizes, 1, k), F.lit(0), lambda a, b: a + b
        )
        return F.struct(start.alias("start"), (-(start + size)).alias("back"))

    return F.transform(sizes, place)


def _detections(text: Column) -> Column:
    """Start, end (negative), rank, label and score of every match of every signature, by place."""
    rules = F.array(
        *[
            F.struct(*[F.lit(v).alias(k) for k, v in zip(("label", "first", "second", "pattern", "score"), rule, strict=True)])
            for rule in signatures()
        ]
    )
    near = F.filter(rules, lambda r: F.contains(text, r["first"]) & F.contains(text, r["second"]))
    found = F.transform(
        near,
        lambda r: F.transform(
            _places(text, r["pattern"]),
            lambda p: F.struct(p["start"].alias("start"), p["back"].alias("back"), (-r["score"]).alias("rank"), r["label"].alias("label")),
        ),
    )
    return F.array_sort(F.flatten(found))


def _certain(found: Column) -> Column:
    """Labels and best score of the detections that no other of at least their rank contains.

    By place, a detection is contained when an earlier one reaches at least as
    far; one running end for each rank tells.
    """
    ranks = [score for score, _, _ in WAYS]
    start = F.struct(
        F.array(*[F.lit(-1) for _ in ranks]).alias("ends"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score")
    )

    def step(state: Column, d: Column) -> Column:
        inside = F.exists(
            F.arrays_zip(state["ends"].alias("end"), F.array(*[F.lit(r) for r in ranks]).alias("score")),
            lambda e: (e["end"] >= -d["back"]) & (e["score"] >= -d["rank"]),
        )
        ends = F.array(*[F.when(d["rank"] == -r, F.greatest(state["ends"][k], -d["back"])).otherwise(state["ends"][k]) for k, r in enumerate(ranks)])
        return F.struct(
            ends.alias("ends"),
            F.when(inside, state["labels"]).otherwise(F.array_union(state["labels"], F.array(d["label"]))).alias("labels"),
            F.when(inside, state["score"]).otherwise(F.greatest(state["score"], -d["rank"])).alias("score"),
        )

    return F.aggregate(found, start, step)


def _words(text: Column) -> Column:
    """Words in a text that begins and ends with a blank, with single blanks between words."""
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) - 1).cast("long")


def license_mentions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: where the base phrases stand, their labels, all labels, and how certain they are.

    Null texts count as empty and have no labels; repeated rows are scanned row
    by row; other columns are not read.
    """
    plain = F.regexp_replace(lower_ascii(F.coalesce(docs[text], F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    trimmed = F.trim(plain)
    rows = docs.select(docs[key].alias("_key"), F.when(trimmed == "", " ").otherwise(F.concat(F.lit(" "), trimmed, F.lit(" "))).alias("_text"))
    body = F.col("_text")
    phrase = F.lit(f"(?<= )(?:{'|'.join(PHRASES)})(?= )")
    gate = body.rlike(_gate())
    rows = rows.select(
        "_key", _words(body).alias("n_words"),
        F.when(gate, F.split(body, phrase, -1)).alias("gaps"),
        F.when(gate, F.regexp_extract_all(body, phrase, F.lit(0))).alias("phrases"),
        F.when(gate, _certain(_detections(body))).alias("sure"),
    )
    n_base = F.greatest(F.size("phrases"), F.lit(0)).cast("long")
    last = F.element_at("phrases", -1)
    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    base = F.coalesce(F.transform(F.array_distinct("phrases"), lambda p: labels[p]), F.array().cast("array<string>"))
    everything = F.array_union(base, F.coalesce("sure.labels", F.array().cast("array<string>")))
    return rows.select(
        F.col("_key").alias(key), "n_words", n_base.alias("n_base"),
        F.when(n_base > 0, _words(F.get("gaps", F.lit(0)))).alias("first_word"),
        F.when(n_base > 0, F.col("n_words") - _words(F.element_at("gaps", -1)) - F.size(F.split(last, " "))).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(everything), ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("sure.score", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document of the corpus names."""
    return license_mentions(read_source(spark, source_dir, "documents"))
