"""Remove per-host boilerplate: lines that appear in too large a fraction of a host's pages.

Line frequency is computed per host, so a menu is removed even on a small site, while a sentence
quoted once each by many sites is kept. Only line hashes are shuffled to compute the counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from corpuslens.llm.rows import pack_rows, unpack_rows
from corpuslens.operators.joins import lookup_join
from corpuslens.workspace import checkpoint

_PADDING = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying a line as boilerplate.

    Attributes:
        max_ratio: Maximum fraction of a host's pages a line can appear in and still be kept.
        min_pages: Minimum page count for a boilerplate line, so that tiny sites keep their text.
    """

    max_ratio: float = 0.02
    min_pages: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.max_ratio <= 1:
            raise ValueError(
                f"The ratio must be above 0 and at most 1, got {self.max_ratio}"
            )


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    host = regexp_extract(
        lower(url), r"^\s*\w+://(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)", 1
    )
    return nullif(host, lit(""))


def boilerplate_lines(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Find each host's boilerplate lines in a DataFrame with ``host`` and ``text`` columns.

    Returns ``host``, the ``line`` hash, its page count (``pages``) and the host's total
    (``host_pages``). Identical texts within a host count as one page, so duplicates do not turn
    their own content into boilerplate.
    """
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    # Add a null sentinel line to every page, so that its count is the host's total page count.
    line = explode(array_union(hashes, array(lit(None).cast("long")))).alias("line")
    valid_pages = pages.dropna(subset=["host", "text"]).withColumn(
        "page", xxhash64("text")
    )
    page_lines = valid_pages.select("host", "page", line).distinct()
    line_counts = page_lines.groupBy("host", "line").agg(count("*").alias("pages"))
    frequent = checkpoint(line_counts.filter(col("pages") >= config.min_pages))
    totals = frequent.filter(isnull("line")).select(
        "host", col("pages").alias("host_pages")
    )
    joined = lookup_join(
        frequent.filter(isnotnull("line")), totals, ["host"], load="host_pages"
    )
    return joined.filter(col("pages") / col("host_pages") > config.max_ratio)


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str,
    config: BoilerplateConfig = BoilerplateConfig(),
    count_as: str | None = "n_dropped_lines",
) -> DataFrame:
    """Remove boilerplate lines from each ``text`` and count them in the column ``count_as``.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines and line
    order are preserved, and every row is kept even if its text becomes empty. A null text stays
    null, and a row with a null host belongs to no site and is left unchanged.

    Each text is filtered in place against its host's boilerplate list, whose length is bounded by
    the host's mean lines per page divided by ``max_ratio``. The list is sorted for binary search,
    so long pages that share most of their lines cost little more than other pages.
    """
    pages = pack_rows(docs, host=col(host) if isinstance(host, str) else host)
    boilerplate = boilerplate_lines(pages.select("host", "row.text"), config)
    boilerplate_by_host = boilerplate.groupBy("host").agg(
        sort_array(collect_list("line")).alias("boilerplate"),
        F.max("host_pages").alias("host_pages"),
        _binary_search_steps(count("*")).alias("steps"),
    )
    joined = lookup_join(
        pages, boilerplate_by_host, ["host"], "left", load="host_pages"
    )
    with_lines = joined.withColumn("lines", split("row.text", "\n"))

    def is_boilerplate(line_hash: Column) -> Column:
        def advance(idx: Column, step: Column) -> Column:
            return idx + when(
                get("boilerplate", idx + step) <= line_hash, step
            ).otherwise(0)

        return get("boilerplate", aggregate("steps", lit(0), advance)) == line_hash

    def should_keep(line: Column) -> Column:
        # Bind the hash to a lambda argument so it is computed once rather than at each search step.
        return ~coalesce(exists(array(_line_hash(line)), is_boilerplate), lit(False))

    filtered = with_lines.withColumn("kept", F.filter("lines", should_keep))
    n_dropped = coalesce(array_size("lines") - array_size("kept"), lit(0))
    count_columns = {count_as: n_dropped.cast("long")} if count_as else {}
    return unpack_rows(filtered, text=array_join("kept", "\n"), **count_columns)


def _binary_search_steps(length: Column) -> Column:
    """Return descending powers of two whose sums cover every index of an array of this length."""
    exponents = sequence(F.length(F.bin(length)) - 1, lit(0))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = btrim(line, lit(_PADDING))
    return when(trimmed != "", xxhash64(trimmed))
