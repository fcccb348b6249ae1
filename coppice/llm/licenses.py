"""Licence detection using only Spark SQL functions: match file contents to templates, then inherit by directory.

Each text is searched in full for passages containing a legal keyword. Candidates are an entire licence file, a file's
header comment, and every paragraph, line and sentence. Each distinct passage becomes a sparse TF-IDF vector and is
joined to the templates on term. Document frequencies count licences, so a file's match doesn't depend on other files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from coppice.functions.columns import any_of, named, string_array_literal
from coppice.llm.columns import bind_once
from coppice.llm.license_templates import TEMPLATES
from coppice.operators.skew import salted_join, spread
from coppice.session import checkpoint

# A passage is compared only if its lowercased text contains one of these. Every template must contain one too.
LEGAL_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "ed under",
)

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*|\.lesser)?(\.(txt|md|rst))?$"
_HEADER_COMMENT_PATTERN = r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"{3}(?s:.*?)\"{3}|(?:#|//|--|;|%)[^\n]*+))++"
_BLANK_LINE_PATTERN = r"\n[ \t\r#*/;%-]*+\n"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
_MAX_TEMPLATE_CHARACTERS = 16 << 20


def _has_legal_keyword(text: Column) -> Column:
    return any_of(text.contains(word) for word in LEGAL_KEYWORDS)


def _split_legal_passages(passages: Column, separator: str) -> Column:
    return flatten(
        transform(
            passages,
            lambda passage: F.filter(split(passage, separator), _has_legal_keyword),
        )
    )


def _extract_legal_passages(text: Column, is_license_file: Column) -> Column:
    """Return the distinct lowercased passages that contain a legal keyword, or null if there are none."""

    def add_lines_and_sentences(paragraphs: Column) -> Column:
        lines = _split_legal_passages(paragraphs, r"\n")
        return concat(
            paragraphs,
            bind_once(
                lines,
                lambda bound_lines: concat(
                    bound_lines,
                    _split_legal_passages(bound_lines, _SENTENCE_END_PATTERN),
                ),
            ),
        )

    def extract_passages(lower_text: Column) -> Column:
        header = when(is_license_file, lower_text).otherwise(
            regexp_extract(lower_text, _HEADER_COMMENT_PATTERN, 0)
        )
        passages = bind_once(
            _split_legal_passages(array(lower_text), _BLANK_LINE_PATTERN),
            add_lines_and_sentences,
        )
        return when(
            _has_legal_keyword(lower_text),
            array_union(F.filter(array(header), _has_legal_keyword), passages),
        )

    return bind_once(lower(text), extract_passages)


def _term_frequencies(texts: DataFrame, *key_columns: str) -> DataFrame:
    """Return each ``term`` of each lowercase ``text`` with its log-scaled term frequency ``tf``."""
    terms = regexp_extract_all(
        replace("text", lit("licence"), lit("license")), lit(_TERM_PATTERN), 0
    )
    grouped = texts.select(*key_columns, explode(terms).alias("term")).groupBy(
        *key_columns, "term"
    )
    return grouped.agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index: one row per ``term`` with its ``idf`` and ``postings`` of L2-normalised weights."""
    entries = [
        (name, text.lower()) for name, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in entries) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates are broadcast, and may hold {_MAX_TEMPLATE_CHARACTERS} characters at most"
        )
    if unmatchable := [
        name
        for name, text in entries
        if not any(word in text for word in LEGAL_KEYWORDS)
    ]:
        raise ValueError(
            f"no passage could match a template without a legal word: {unmatchable}"
        )
    columns = (string_array_literal(entry[i] for entry in entries) for i in (0, 1))
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(*columns)))
        .toDF("license", "text")
    )
    terms = _term_frequencies(
        templates_df.withColumn("template", xxhash64("license", "text")),
        "template",
        "license",
    )
    idf = _idf(
        size(collect_set("license").over(Window.partitionBy("term"))), len(templates)
    )
    weight = col("tf") * col("idf")
    unit_weight = weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    weighted = terms.withColumn("idf", idf).withColumn("weight", unit_weight)
    postings = collect_list(struct("template", "license", "weight")).alias("postings")
    return weighted.groupBy("term", "idf").agg(postings)


def _idf(document_frequency: Column, license_count: int) -> Column:
    return 1 + log((1 + license_count) / (1 + document_frequency))


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Return the ``license`` of the most similar template for each ``passage``, if it reaches ``min_cosine``.

    ``evidence`` is the dot product before dividing by the passage's norm, so it grows with the length of the match.
    """
    index = broadcast(_build_template_index(passages.sparkSession, templates))
    weight = col("tf") * coalesce("idf", _idf(lit(1), len(templates)))
    dot_products = (
        _term_frequencies(passages, "passage")
        .join(index, "term", "left")
        .withColumns(
            {
                "own": weight,
                "norm": sqrt(
                    F.sum(weight * weight).over(Window.partitionBy("passage"))
                ),
            }
        )
        .select("passage", "own", "norm", inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(
            F.sum(col("own") * col("weight")).alias("product"),
            F.max("norm").alias("norm"),
        )
    )
    # Round so that ties don't depend on floating-point summation order.
    scored = dot_products.selectExpr(
        "*", "round(product / norm, 9) AS cosine", "round(product, 6) AS evidence"
    )
    best_match = min_by(
        struct("license", "cosine", "evidence"),
        struct(-col("cosine"), "license", "template"),
    )
    candidates = scored.filter(col("cosine") >= min_cosine)
    return (
        candidates.groupBy("passage")
        .agg(best_match.alias("best"))
        .select("passage", "best.*")
    )


def _best_match(*columns: str) -> Column:
    """Aggregate to the match with the highest ``evidence``, so a full licence ranks above a single line within it."""
    return min_by(struct(*columns), struct(-col("evidence"), *columns))


def _resolve_inherited_licenses(
    directories: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Join each directory to itself and its ancestors, returning the nearest licence file's match as ``inherited``."""
    ancestors = directories.selectExpr(
        "repository",
        "directory AS below",
        "explode(sequence(0, size(directory))) AS depth",
    ).withColumn("directory", F.slice("below", 1, col("depth")))
    licensed_ancestors = salted_join(
        ancestors, declared_licenses, ["repository", "directory"], "inner", "below"
    )
    nearest_match = max_by("declared", "depth").alias("inherited")
    return licensed_ancestors.groupBy(
        "repository", col("below").alias("directory")
    ).agg(nearest_match)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.8,
    id_column: str = "doc_id",
    repository_column: str = "repository",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Detect the licence of each file, returning one row per input row.

    The output columns are ``doc_id``, ``repository``, ``path``, ``license``, ``cosine``, ``origin`` and ``found_in``.

    A match in the file's own text takes precedence (``origin`` is 'license_file' or 'header'). Otherwise the file
    inherits from the nearest enclosing directory, starting with its own, that has a matched licence file in the same
    repository ('inherited'). Failing that, its licence is null ('none'). ``found_in`` is the path of the file that
    matched. If several passages match, the one with the most matched text is used, with ties broken by licence name.

    Texts are never truncated; files with null or empty text can only inherit. A null repository is treated as a
    separate repository, and a file with a null path neither inherits nor propagates a licence. Rows with the same id,
    repository and path are treated as one file and get the same result. Empty input gives an empty result.
    """
    path = named(path_column).cast("string")
    file_key = [named(id_column), named(repository_column).cast("string"), path]
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    metadata_columns = [
        struct(
            *(
                column.alias(name)
                for column, name in zip(file_key, ("doc_id", "repository", "path"))
            )
        ).alias("file"),
        struct(file_key[1].alias("name")).alias("repository"),
        F.slice(segments, 1, greatest(array_size(segments) - 1, lit(0))).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
    ]
    passages = spread(files).select(
        *metadata_columns,
        explode(_extract_legal_passages(named(text_column), is_license_file)).alias(
            "text"
        ),
    )
    passages = checkpoint(passages.withColumn("passage", unhex(md5("text"))))
    passage_matches = _match_templates(
        passages.groupBy("passage").agg(first("text").alias("text")),
        templates,
        min_cosine,
    )
    file_matches = salted_join(
        passages.drop("text"), checkpoint(passage_matches), ["passage"], "inner", "file"
    )
    file_matches = checkpoint(
        file_matches.drop("passage").withColumn("found_in", col("file.path"))
    )

    best_match = _best_match("license", "cosine", "found_in")
    file_licenses = file_matches.groupBy("file").agg(best_match.alias("own"))
    declared_licenses = (
        file_matches.filter("is_license_file")
        .groupBy("repository", "directory")
        .agg(best_match.alias("declared"))
    )
    file_metadata = files.select(*metadata_columns)
    directory_key = ["repository", "directory"]
    inherited_licenses = _resolve_inherited_licenses(
        file_metadata.select(*directory_key).distinct(), declared_licenses
    )
    resolved = salted_join(
        file_metadata, inherited_licenses, directory_key, "left", "file"
    )
    resolved = salted_join(
        resolved, file_licenses, ["file"], "left", "file", keys_from=file_metadata
    )
    origin = """CASE WHEN own IS NOT NULL THEN IF(is_license_file, 'license_file', 'header')
                     WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin"""
    return resolved.withColumn("match", coalesce("own", "inherited")).selectExpr(
        "file.*", "match.license", "match.cosine", origin, "match.found_in"
    )
