"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each word k-gram in a text is hashed and joined to its positions in the templates. Each hit votes
for a diagonal: its text position minus its template position. An exact copy concentrates its
votes on one diagonal, while insertions and deletions spread them over a few neighbouring ones.
These are merged into a band, and the span it covers is compared with the template.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from corpuslens.llm.license_templates import TEMPLATES, Template
from corpuslens.llm.rows import pack_rows, text_digest, unpack_rows
from corpuslens.operators.joins import lookup_join
from corpuslens.workspace import Measured, measure

# A run of anything but ASCII control characters, spaces and punctuation. Assumes A-Z is lowercased.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_OF_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Templates with at least this many words are notices and are fuzzy-matched. Shorter ones are names.
_NOTICE_WORDS = 8
_NAME_GRAM, _NOTICE_GRAM = 2, 4


@dataclass(frozen=True)
class LicenseMatchConfig:
    """Fuzzy-matching thresholds for license notices. Names must match exactly.

    Attributes:
        max_shift: Maximum number of inserted or deleted words between two merged diagonals.
        min_votes: Minimum fraction of a template's k-grams that a candidate span must match.
        min_similarity: Minimum value of 1 - edit distance / template length, in characters.
    """

    max_shift: int = 6
    min_votes: float = 0.25
    min_similarity: float = 0.8


def license_words(text: Column | str) -> Column:
    """Split a text into words, lowercasing A-Z. A null text yields an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    config: LicenseMatchConfig = LicenseMatchConfig(),
) -> DataFrame:
    """Add each text's word count (``n_words``) and matches (``licenses``), sorted by start.

    Each match has zero-based word offsets ``start`` and ``end`` (exclusive), plus ``label``,
    ``is_base`` and ``similarity``. Overlaps resolve to the match with the most matching text, or
    the first on a tie; base phrases are always kept. A null or empty text has no words and no
    matches. Duplicate texts share their votes, which are combined before any shuffle.
    """
    template_table = measure(_template_table(docs.sparkSession, templates))
    spans = _candidate_spans(
        _diagonal_votes(docs, template_table.rows), template_table, config
    )
    joined = lookup_join(
        pack_rows(docs, digest=text_digest("text")), spans, ["digest"], "left"
    )

    words = when(isnotnull("spans"), license_words("row.text"))
    # Bind the words to a lambda argument so the text is split once rather than once per span.
    matches = transform(
        array(words), lambda tokens: _verify_spans(col("spans"), tokens, config)
    )
    resolved = transform(matches, _resolve_overlaps)[0]
    n_words = regexp_count(coalesce("row.text", lit("")), lit(_WORD_OF_ANY_CASE))
    return unpack_rows(
        joined, n_words=n_words.cast("long"), licenses=coalesce(resolved, array())
    )


def _template_table(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    def get_field(name: str) -> Column:
        return lit([getattr(template, name) for template in templates])[
            col("id").cast("int")
        ]

    if not templates:
        raise ValueError("Need at least one template")
    words = license_words(get_field("text"))
    return spark.range(len(templates), numPartitions=1).select(
        col("id").alias("template"),
        get_field("label").alias("label"),
        get_field("is_base").alias("is_base"),
        words.alias("words"),
        when(array_size(words) < _NOTICE_WORDS, _NAME_GRAM)
        .otherwise(_NOTICE_GRAM)
        .alias("k"),
    )


def _hash_ngrams(df: DataFrame, id_col: str, sizes: Sequence[int]) -> DataFrame:
    """Return an n-gram hash (``gram``) for each size and start ``position`` in ``words``."""
    exploded = df.select(
        id_col, "words", posexplode_outer("words").alias("position", "word")
    )
    ngram = [get("words", col("position") + offset) for offset in range(max(sizes))]
    hashes = [
        when(ngram[size - 1].isNotNull(), xxhash64(*ngram[:size])) for size in sizes
    ]
    return exploded.select(
        id_col, "position", explode(array(*hashes)).alias("gram")
    ).dropna()


def _diagonal_votes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the matching template positions (``places``) per text, template and ``diagonal``."""
    name_ngrams, notice_ngrams = (
        _hash_ngrams(templates.filter(col("k") == k), "template", [k])
        for k in (_NAME_GRAM, _NOTICE_GRAM)
    )
    index = name_ngrams.unionByName(notice_ngrams).withColumnRenamed(
        "position", "place"
    )
    texts = docs.select(
        text_digest("text").alias("digest"), license_words("text").alias("words")
    )
    votes = lookup_join(
        _hash_ngrams(texts, "digest", [_NAME_GRAM, _NOTICE_GRAM]), index, ["gram"]
    )
    diagonal = (col("position") - col("place")).alias("diagonal")
    return votes.groupBy("digest", "template", diagonal).agg(
        collect_set("place").alias("places")
    )


def _candidate_spans(
    diagonals: DataFrame, templates: Measured, config: LicenseMatchConfig
) -> DataFrame:
    """Return each text's candidate ``spans``: bands of neighbouring diagonals with enough votes."""
    joined = lookup_join(diagonals, templates, ["template"])
    is_name = col("k") == _NAME_GRAM
    n_words = array_size("words")
    max_shift = when(is_name, 0).otherwise(least(lit(config.max_shift), n_words - 1))
    window = Window.partitionBy("digest", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("shift")
    banded = (
        joined.select(*diagonals.columns, max_shift.alias("shift"))
        .withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(window))
    )
    # The diagonals of the first and last matching template positions set the span's boundaries.
    bands = banded.groupBy("digest", "template", "band").agg(
        array_size(array_distinct(flatten(collect_set("places")))).alias("votes"),
        F.min(struct(array_min("places"), "diagonal"))["diagonal"].alias("first"),
        F.max(struct(array_max("places"), "diagonal"))["diagonal"].alias("last"),
    )
    threshold = (n_words - col("k") + 1) * when(is_name, 1.0).otherwise(
        config.min_votes
    )
    start = greatest("first", lit(0))
    span = struct(
        start.alias("start"),
        greatest(col("last") + n_words, start).alias("end"),
        "label",
        "is_base",
        is_name.alias("is_name"),
        array_join("words", " ").alias("wording"),
    )
    candidates = lookup_join(bands, templates, ["template"]).filter(
        col("votes") >= threshold
    )
    return candidates.groupBy("digest").agg(collect_list(span).alias("spans"))


def _verify_spans(spans: Column, words: Column, config: LicenseMatchConfig) -> Column:
    """Filter spans by template similarity and sort them; ``weight`` measures the matching text."""

    def add_edit_distance(span: Column) -> Column:
        text = array_join(
            F.slice(words, span["start"] + 1, span["end"] - span["start"]), " "
        )
        edit_distance = when(text == span["wording"], 0).when(
            ~span["is_name"], levenshtein(text, span["wording"])
        )
        return span.withField("edits", edit_distance)

    def score_span(span: Column) -> Column:
        template_length = length(span["wording"])
        return struct(
            span["start"].cast("long").alias("start"),
            least(span["end"], array_size(words)).cast("long").alias("end"),
            span["label"].alias("label"),
            span["is_base"].alias("is_base"),
            (1 - span["edits"] / template_length).alias("similarity"),
            (template_length - 2 * span["edits"]).alias("weight"),
        )

    scored = transform(transform(spans, add_edit_distance), score_span)
    return sort_array(
        F.filter(scored, lambda span: span["similarity"] >= config.min_similarity)
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps in one pass over the sorted matches, keeping the higher-weight match."""

    def merge_match(acc: Column, match: Column) -> Column:
        last = element_at(acc, -1)
        prefix = F.slice(acc, 1, array_size(acc) - 1)
        is_disjoint = when(
            array_size(acc) > 0, last["end"] <= match["start"]
        ).otherwise(True)
        return (
            when(is_disjoint, array_append(acc, match))
            .when(match["weight"] > last["weight"], array_append(prefix, match))
            .otherwise(acc)
        )

    non_base_matches = F.filter(matches, lambda match: ~match["is_base"])
    resolved = aggregate(non_base_matches, F.slice(matches, 1, 0), merge_match)
    combined = sort_array(
        concat(F.filter(matches, lambda match: match["is_base"]), resolved)
    )
    return transform(combined, lambda match: match.dropFields("weight"))
