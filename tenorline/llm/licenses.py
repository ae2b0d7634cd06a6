"""Detect the license of each file using only DataFrame functions.

Passages that contain license keywords are compared with templates by the cosine similarity of sparse TF-IDF vectors
of unigrams and bigrams. A file without its own notice inherits from the license file in the nearest enclosing directory.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tenorline.llm.corpus import deduplicate_by_id
from tenorline.llm.license_templates import (
    LICENSE_KEYWORDS,
    FALLBACK_LICENSE,
    default_templates,
    load_license_texts,
)
from tenorline.llm.staging import store
from tenorline.operators.joins import join_on
from tenorline.operators.reshape import literal_table
from tenorline.operators.sizing import broadcast_if_small

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
UNKNOWN_LICENSE = "NOASSERTION"
# Related licenses share most of their wording, so a full-text match overrides a notice only if it is nearly exact.
SIMILAR_TEXT, SAME_TEXT = 0.9, 0.98
FINDING_SCHEMA = "struct<license: string, similarity: double, evidence_id: long>"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return the ``license`` and supporting evidence for files with ``doc_id``, ``repo``, ``path`` and ``text``.

    ``similarity`` is the cosine similarity to the best template, ``evidence_id`` is the file containing the notice,
    and ``inherited`` is true if that is a different file. Every line and paragraph containing one of the ``keywords``
    is compared, regardless of its position, and license files are also compared as a whole. A file's matches are
    ranked by longest template, then highest similarity, then license name.

    With the default templates, license files are also compared with the full texts from ``load_license_texts``. Such
    a match ranks above all notices if its similarity reaches ``SAME_TEXT``, and below them if it only reaches
    ``SIMILAR_TEXT``.

    A license file that matches no template assigns ``NOASSERTION`` to its directory. A file with no notice and no
    license file to inherit from gets nulls. A null text has no notice, a null path inherits nothing, and a null repo
    is treated as a repository of its own. ``templates`` has the columns ``license`` and ``text``.
    """
    spark = files.sparkSession
    license_texts = load_license_texts() if templates is None else {}
    templates = default_templates(spark) if templates is None else templates
    files = deduplicate_by_id(files, "text", "repo", "path")
    parsed_files = store(
        files.select(
            "doc_id",
            "repo",
            "path",
            _extract_keyword_passages(keywords).alias("passages"),
        ).withColumns(
            {
                "folders": _split_directories(col("path")),
                "governs": col("path").rlike(LICENSE_FILE_PATTERN),
            }
        ),
        "files",
    )
    passages = parsed_files.select(
        "doc_id", explode("passages").alias("text")
    ).withColumn("passage", md5("text"))
    matches = match_best_templates(
        passages.select("passage", "text").distinct(), templates
    )
    matches = store(matches.filter(col("similarity") >= min_similarity), "matches")
    file_matches = passages.join(matches, "passage").withColumn("doubtful", lit(False))
    if license_texts:
        full_texts = literal_table(
            spark, license_texts.items(), "license string, text string"
        )
        file_matches = file_matches.unionByName(
            _match_full_texts(parsed_files, full_texts, min_similarity),
            allowMissingColumns=True,
        )
    is_fallback = col("license") == FALLBACK_LICENSE
    sort_key = struct(
        is_fallback, "doubtful", -col("n_terms"), -col("similarity"), "license"
    )
    notices = file_matches.groupBy("doc_id")
    notices = store(
        notices.agg(
            min_by(_build_finding("license", "similarity"), sort_key).alias("own")
        ),
        "notices",
    )
    unknown_finding = when(
        col("governs"), _build_finding(lit(UNKNOWN_LICENSE), lit(None).cast("double"))
    )
    scanned = parsed_files.drop("passages").join(notices, "doc_id", "left")
    scanned = store(
        scanned.withColumn("own", coalesce("own", unknown_finding)), "scanned"
    )

    resolved = join_on(
        scanned,
        store(_resolve_directory_licenses(scanned), "directories"),
        ["repo", "folders"],
        "left",
        nulls_match=True,
    )
    resolved = resolved.select(
        "doc_id", "repo", "path", coalesce("own", "above").alias("finding")
    )
    is_inherited = coalesce(col("finding.evidence_id") != col("doc_id"), lit(False))
    return resolved.select(
        "doc_id", "repo", "path", "finding.*", is_inherited.alias("inherited")
    )


def match_best_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best template's ``license``, ``n_terms`` and ``similarity`` for each ``passage`` id and ``text``.

    A term's weight is (1 + ln count) * ln(1 + L / l), where l of the L licenses contain it; unseen terms use l = sqrt(L).
    IDF therefore depends only on the templates, so a file's result is independent of the other files in the scan.
    """
    templates = templates.select("license", "text").dropna().distinct()
    n_licenses = templates.select("license").distinct().count()
    term_counts = _count_terms(
        templates.withColumn("template", xxhash64("license", "text")),
        "template",
        "license",
    )
    weight = (1 + log("count")) * log1p(
        try_divide(lit(n_licenses), coalesce("users", lit(n_licenses**0.5)))
    )
    template_window = Window.partitionBy("template")
    weighted = term_counts.withColumn(
        "users", size(collect_set("license").over(Window.partitionBy("term")))
    )
    weighted = weighted.withColumns(
        {
            "unit_weight": weight / sqrt(F.sum(weight * weight).over(template_window)),
            "n_terms": count("*").over(template_window),
        }
    )
    postings = collect_list(
        struct("template", "license", "n_terms", "unit_weight")
    ).alias("postings")
    inverted_index = broadcast_if_small(
        store(weighted.groupBy("term", "users").agg(postings), "template_index")
    )

    terms = _count_terms(passages.repartition("passage"), "passage").join(
        inverted_index, "term", "left"
    )
    terms = terms.withColumn("weight", weight)
    norms = terms.groupBy("passage").agg(
        sqrt(F.sum(col("weight") * col("weight"))).alias("norm")
    )
    shared_terms = terms.select("passage", "weight", inline("postings"))
    dot_products = shared_terms.groupBy(
        "passage", "template", "license", "n_terms"
    ).agg(expr("sum(weight * unit_weight) AS dot"))
    scored = dot_products.join(norms, "passage").withColumn(
        "similarity", F.round(col("dot") / col("norm"), 9)
    )
    best_match = min_by(
        struct("license", "n_terms", "similarity"),
        struct(-col("similarity"), "license", "n_terms"),
    )
    return (
        scored.groupBy("passage")
        .agg(best_match.alias("best"))
        .select("passage", "best.*")
    )


def _match_full_texts(
    parsed_files: DataFrame, full_texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Match license files against the full license texts. A license file's longest passage is its entire text."""
    longest = array_max(
        transform("passages", lambda text: struct(length(text), text.alias("text")))
    )
    license_files = parsed_files.filter("governs").select(
        col("doc_id").alias("passage"), longest["text"].alias("text")
    )
    matches = match_best_templates(license_files, full_texts).filter(
        col("similarity") >= max(min_similarity, SIMILAR_TEXT)
    )
    matches = matches.withColumnRenamed("passage", "doc_id").withColumn(
        "doubtful", col("similarity") < SAME_TEXT
    )
    return store(matches, "whole_matches")


def _extract_keyword_passages(keywords: Sequence[str]) -> Column:
    pattern = "(?i)" + "|".join(map(re.escape, keywords))
    text = col("text")
    passages = concat(split(text, r"\n"), split(text, r"\n[^\n\p{L}\p{N}]*+\n"))
    keyword_passages = when(
        text.rlike(pattern), F.filter(passages, lambda passage: passage.rlike(pattern))
    ).otherwise(array())
    return array_distinct(
        array_compact(
            array_append(
                keyword_passages, when(col("path").rlike(LICENSE_FILE_PATTERN), text)
            )
        )
    )


def _count_terms(df: DataFrame, *keys: str) -> DataFrame:
    """Count the lowercased unigrams and bigrams in ``text``, normalizing 'licence' to 'license' and version 2.0 to 2."""
    normalized = regexp_replace(
        replace(lower("text"), lit("licenc"), lit("licens")), r"(?<=\d)\.0\b", ""
    )
    words = df.select(
        *keys,
        regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias("words")
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms = words.select(*keys, explode_outer(concat("words", bigrams)).alias("term"))
    return terms.filter(col("term").isNotNull()).groupBy(*keys, "term").count()


def _build_finding(license: Column | str, similarity: Column | str) -> Column:
    return struct(license, similarity, "doc_id").cast(FINDING_SCHEMA)


def _split_directories(path: Column) -> Column:
    """Split a file path into its directory segments, dropping empty and '.' segments."""
    segments = split(path, "/")
    return F.filter(
        F.slice(segments, 1, array_size(segments) - 1),
        lambda segment: ~segment.isin("", "."),
    )


def _resolve_directory_licenses(scanned: DataFrame) -> DataFrame:
    """For each directory, return the finding of the nearest license file in it or an ancestor, as ``above``.

    The join is on directories rather than files, so even a very large directory contributes only one row.
    """
    sort_key = struct(
        coalesce(-col("own.similarity"), lit(0.0)), "own.license", "doc_id"
    )
    licensed_dirs = scanned.filter("governs").groupBy(
        "repo", col("folders").alias("ancestor")
    )
    licensed_dirs = store(
        licensed_dirs.agg(min_by("own", sort_key).alias("above")), "licensed"
    )
    ancestors = transform(
        sequence(lit(0), size("folders")), lambda depth: F.slice("folders", 1, depth)
    )
    directories = (
        scanned.select("repo", "folders").filter(col("folders").isNotNull()).distinct()
    )
    candidates = directories.withColumn("ancestor", explode(ancestors))
    licensed_ancestors = join_on(
        candidates, licensed_dirs, ["repo", "ancestor"], nulls_match=True
    )
    return licensed_ancestors.groupBy("repo", "folders").agg(
        max_by("above", size("ancestor")).alias("above")
    )
