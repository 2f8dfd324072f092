"""Sanitise PII by redacting identifiers and the terms that disclose them.

Masking an address is not enough if a name that only ever occurs with it remains in the text. Each
identifier is therefore treated as a protected entity c, and the disclosure risk of a term t is
their pointwise mutual information in the corpus, normalised by the entity's information content:

    disclosure = log(P(c, t) / (P(c) P(t))) / -log P(c),

which is 1 if the term uniquely identifies the entity and 0 if they are independent (Sanchez and
Batet, "C-sanitized", 2016). A term that reaches the threshold is generalised to its stem if the
stem is below the threshold, and removed otherwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    least,
    log,
    try_divide,
    when,
)

from corpuslens.llm.batches import Tokens, map_texts, normalise, make_text_udf
from corpuslens.llm.identifiers import IDENTIFIERS, Span, find_identifiers
from corpuslens.llm.rows import pack_rows, text_digest, unpack_rows
from corpuslens.operators.joins import lookup_join
from corpuslens.workspace import checkpoint

REVEALING_TERM_KIND = "term"

_TERM = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_RESULT_TYPE = pa.struct({"spans": _SPANS_TYPE, "changed": pa.string()})


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and generalising terms that disclose an identifier.

    Attributes:
        threshold: Disclosure score at or above which a term is sanitised.
        min_texts: Minimum number of distinct texts in which the term and identifier must co-occur.
            With 1, a surname seen only once is flagged, along with other equally rare words.
        stem_length: Number of leading characters kept when a term is generalised.
    """

    threshold: float = 0.9
    min_texts: int = 1
    stem_length: int = 3


def revealing_terms(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each ``entity`` with the terms and stems whose ``disclosure`` reaches the threshold.

    Probabilities are fractions of all rows in ``docs``. A term co-occurs with every identifier in
    the same text regardless of distance, and tokens inside an identifier do not count as terms.
    Entities are formatted as ``kind:value``, and stems end in ``*``.
    """
    contexts = _build_contexts(docs, config)
    return _find_revealing_terms(docs, contexts, _aggregate_entities(contexts), config)


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add the PII ``spans`` found in each ``text`` and the redacted text as ``sanitised``.

    Each span has a ``kind`` (an identifier kind or ``term``) and code point offsets ``start`` and
    ``end`` (exclusive). Spans are sorted by start, and identifiers may overlap. Identifiers are
    replaced with their kind in brackets. A term that reveals any identifier is sanitised in every
    text that contains it, whether or not the identifier is present. A null text stays null.
    """
    contexts = _build_contexts(docs, config)
    # Entities confined to the same text are revealed by the same terms, so keep one representative.
    # Otherwise a long list of names and addresses would join every name to every address.
    recurring = when(isnull("only_text"), col("entity")).alias("recurring")
    entity_groups = _aggregate_entities(contexts).groupBy(
        "only_text", recurring, "with_entity"
    )
    entities = entity_groups.agg(F.min("entity").alias("entity"))
    risky_terms = (
        _find_revealing_terms(docs, contexts, entities, config)
        .select("term")
        .distinct()
    )
    matched = lookup_join(
        _terms_by_text(docs, config.stem_length), risky_terms, ["term"], "left_semi"
    )
    terms = matched.groupBy("digest").agg(collect_set("term").alias("terms"))
    joined = lookup_join(
        pack_rows(docs, digest=text_digest("text")), terms, ["digest"], "left"
    )
    results = joined.withColumn(
        "result", _sanitise_column(col("row.text"), col("terms"), config)
    )
    sanitised = coalesce("result.changed", "row.text")
    return unpack_rows(results, spans=col("result.spans"), sanitised=sanitised)


def _build_contexts(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return ``entities``, ``terms`` and a ``rows`` count per distinct text with identifiers."""

    def extract_contexts(texts: pa.Array, digests: pa.Array) -> Iterator[dict]:
        if identifiers := find_identifiers(texts):
            contexts = (
                _extract_context(texts[i], spans, config)
                for i, spans in identifiers.items()
            )
            entities, terms = (
                pa.array(values, pa.list_(pa.string())) for values in zip(*contexts)
            )
            yield {
                "digest": digests.take(list(identifiers)),
                "entities": entities,
                "terms": terms,
            }

    texts = docs.select("text", text_digest("text").alias("digest"))
    extracted = map_texts(
        texts,
        extract_contexts,
        "digest binary, entities array<string>, terms array<string>",
    )
    return checkpoint(
        extracted.groupBy(*extracted.columns).agg(count("*").alias("rows"))
    )


def _aggregate_entities(contexts: DataFrame) -> DataFrame:
    """Count the rows containing each ``entity``, as ``with_entity``.

    ``only_text`` is the text's digest if the entity occurs in a single distinct text, else null.
    """
    mentions = contexts.select("digest", "rows", explode("entities").alias("entity"))
    only_text = when(count("*") == 1, F.min("digest")).alias("only_text")
    return mentions.groupBy("entity").agg(F.sum("rows").alias("with_entity"), only_text)


def _find_revealing_terms(
    docs: DataFrame, contexts: DataFrame, entities: DataFrame, config: DisclosureConfig
) -> DataFrame:
    info_content = log(docs.count() / col("with_entity"))

    def score_disclosure(joint_count: Column) -> Column:
        # An identifier in every row carries no information, so nothing can disclose it.
        return try_divide(
            info_content + log(joint_count / col("with_term")), info_content
        )

    mentions = contexts.select("digest", explode("entities").alias("entity"))
    mentions = lookup_join(
        mentions, entities.select("entity", "with_entity"), ["entity"]
    )
    terms = contexts.select("digest", "rows", explode("terms").alias("term"))
    doc_freqs = _term_counts(docs, config.stem_length).join(
        terms.select("term").distinct(), "term"
    )
    pairs = lookup_join(lookup_join(terms, doc_freqs, ["term"]), mentions, ["digest"])

    # The smaller frequency bounds the co-occurrence count, pruning most pairs before the shuffle.
    candidates = pairs.filter(
        score_disclosure(least("with_entity", "with_term")) >= config.threshold
    )
    cooccurrences = candidates.groupBy("entity", "term", "with_entity", "with_term")
    cooccurrences = cooccurrences.agg(
        F.sum("rows").alias("both"), count("*").alias("texts")
    )
    supported = cooccurrences.filter(col("texts") >= config.min_texts)
    scored = supported.select(
        "entity", "term", score_disclosure(col("both")).alias("disclosure")
    )
    return scored.filter(col("disclosure") >= config.threshold)


def _term_counts(docs: DataFrame, stem_length: int) -> DataFrame:
    """Return the document frequency (``with_term``) of each term and stem outside identifiers."""

    def count_terms(texts: pa.Array) -> Iterator[dict]:
        spans = find_identifiers(texts)
        stripped = [
            " ".join(
                match[0] for match in _terms_outside_identifiers(texts[i], spans[i])
            )
            for i in spans
        ]
        pii_free = texts.filter(
            pa.array([i not in spans for i in range(len(texts))], pa.bool_())
        )
        normalised = pa.concat_arrays(
            [normalise(pii_free), pa.array(stripped, pa.string())]
        )
        terms = Tokens.words(normalised).distinct()
        for tokens in (terms, terms.stems(stem_length).distinct()):
            yield {"term": tokens.vocabulary, "rows": tokens.per_entry()}

    batch_counts = map_texts(docs.select("text"), count_terms, "term string, rows long")
    return batch_counts.groupBy("term").agg(F.sum("rows").alias("with_term"))


def _terms_by_text(docs: DataFrame, stem_length: int) -> DataFrame:
    """Return a ``digest, term`` row for every distinct term and stem in each text."""

    def extract_terms(texts: pa.Array, digests: pa.Array) -> Iterator[dict]:
        terms = Tokens.words(normalise(texts)).distinct()
        for tokens in (terms, terms.stems(stem_length).distinct()):
            yield {
                "digest": digests.take(tokens.owners),
                "term": tokens.vocabulary.take(tokens.codes),
            }

    texts = docs.select("text", text_digest("text").alias("digest"))
    return map_texts(texts, extract_terms, "digest binary, term string")


def _terms_outside_identifiers(
    text: pa.Scalar, identifiers: list[Span]
) -> list["regex.Match"]:
    """Return regex matches for the lowercased terms that do not overlap any identifier."""
    identifier_mask = bytearray(max((span.end for span in identifiers), default=0))
    for span in identifiers:
        identifier_mask[span.start : span.end] = b"\x01" * (span.end - span.start)
    # Unlike Python, Arrow lowercases each character to exactly one, so offsets are preserved.
    matches = regex.finditer(_TERM, pc.utf8_lower(text).as_py())
    return [match for match in matches if identifier_mask.find(1, *match.span()) < 0]


def _stem(term: str, length: int) -> str | None:
    return f"{term[:length]}*" if len(term) > length else None


def _extract_context(
    text: pa.Scalar, spans: list[Span], config: DisclosureConfig
) -> tuple[list, list]:
    """Return the text's distinct entities, and its distinct terms and stems."""
    content = text.as_py()
    terms = {match[0] for match in _terms_outside_identifiers(text, spans)}
    stems = {_stem(term, config.stem_length) for term in terms} - {None}
    entities = {
        f"{span.kind}:{IDENTIFIERS[span.kind].canonical(content[span.start : span.end])}"
        for span in spans
    }
    return sorted(entities), sorted(terms | stems)


def _sanitise_column(
    text: Column, risky_terms: Column, config: DisclosureConfig
) -> Column:
    """Return a struct of PII ``spans`` and the redacted text (``changed``, null if no spans)."""

    def sanitise_batch(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        identifiers = find_identifiers(texts)
        for index in {
            *identifiers,
            *pc.indices_nonzero(term_lists.is_valid()).tolist(),
        }:
            spans = identifiers.get(index, [])
            terms = set(term_lists[index].as_py() or ())
            results[index] = _sanitise_text(
                texts[index], spans, terms, config.stem_length
            )
        return pa.array(results, _RESULT_TYPE)

    result_schema = (
        "spans array<struct<kind string, start int, end int>>, changed string"
    )
    return make_text_udf(sanitise_batch, result_schema)(text, risky_terms)


def _sanitise_text(
    text: pa.Scalar, identifiers: list[Span], risky_terms: set[str], stem_length: int
) -> tuple[list[dict], str]:
    replacements = {span: f"[{span.kind}]" for span in identifiers}
    for match in _terms_outside_identifiers(text, identifiers) if risky_terms else ():
        if match[0] in risky_terms:
            stem = _stem(match[0], stem_length)
            replacement = stem if stem and stem not in risky_terms else "[removed]"
            replacements[Span(REVEALING_TERM_KIND, *match.span())] = replacement
    spans = sorted(replacements, key=lambda span: span.start)
    content, parts, offset = text.as_py(), [], 0
    for span in spans:
        if span.end > offset:
            parts += [content[offset : span.start], replacements[span]]
            offset = span.end
    return list(map(vars, spans)), "".join([*parts, content[offset:]])
