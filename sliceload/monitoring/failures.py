"""Analyze copy failures by grouping errors by error code and by message template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    trim,
    upper,
)

from sliceload.monitoring.runs import SLICE_KEY, with_db_link
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize

# Matches the error code that the database includes in its error messages.
_ERROR_CODE = "[Dd][Bb]-[0-9]{5}"

# Patterns for the tokens that vary between occurrences of the same message.
_QUOTED_VALUE = r"""«[^«»\n]*»|"[^"\n]*"|(?<!\w)'[^'\n]*'(?!\w)"""
_WORD_WITH_DIGIT = r"(?<![\w$#])[\w$#]*\d[\w$#]*"
_IDENTIFIER = r"(?<![\p{L}_$#])\p{Lu}[\p{Lu}_$#]++(?!\p{L})"
_VARIABLE_TOKEN = "|".join((_QUOTED_VALUE, _WORD_WITH_DIGIT, _IDENTIFIER))
_WILDCARD = "*"

NO_TEXT = "(no text)"

# Minimum share of a word's reports that a code needs to get its vote. Caps codes per word at ten.
_MIN_VOTE_PER_MILLE = 100


def _with_error_code(df: DataFrame) -> DataFrame:
    error_code = upper(regexp_substr("error_text", lit(_ERROR_CODE)))
    return df.withColumn("error_code", error_code)


def _filter_error_events(events: DataFrame) -> DataFrame:
    return _with_error_code(events.where("status = 'ERROR'"))


def summarize_errors(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Count errors and affected runs per link and error code, with first and last timestamps."""
    errors = _filter_error_events(events)
    errors_per_run = (
        errors.select("event_id", "run_id", "error_code", "logged_at")
        .distinct()
        .groupBy("run_id", "error_code")
        .agg(*_occurrence_aggregates())
    )
    return (
        with_db_link(errors_per_run, runs, errors, "left")
        .groupBy("db_link", "error_code")
        .agg(
            F.sum("n_errors").alias("n_errors"),
            count("*").alias("n_runs"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def summarize_retries(events: DataFrame) -> DataFrame:
    """Count the affected, retried and recovered slices per error code.

    This distinguishes transient errors, which are worth retrying automatically, from permanent
    ones.
    """
    slice_events = events.where("isnotnull(part_num)")
    sort_key = "struct(logged_at, event_id)"
    first_errors = (
        _filter_error_events(slice_events)
        .groupBy(*SLICE_KEY, "error_code")
        .agg(expr(f"min({sort_key}) AS failed"))
    )
    last_events = slice_events.groupBy(*SLICE_KEY).agg(
        expr(f"max(IF(status = 'STARTED', {sort_key}, NULL)) AS started"),
        expr(f"max(IF(status = 'SUCCESS', {sort_key}, NULL)) AS succeeded"),
    )
    return (
        first_errors.join(last_events, list(SLICE_KEY))
        .groupBy("error_code")
        .agg(
            expr("count(*) AS n_slices"),
            expr("count_if(greatest(started, succeeded) > failed) AS n_retried"),
            expr("count_if(succeeded > failed) AS n_recovered"),
        )
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("n_errors"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    ]


def assign_error_causes(events: DataFrame, min_support: int = 3) -> DataFrame:
    """Assign each error event a ``cause``: the message template it shares with similar errors.

    Each message line is normalized to a template by removing error codes and masking variable
    tokens. Templates that differ by one word are clustered into a family, labeled with its most
    frequent template. The cause is the family of the first line whose family occurs at least
    ``min_support`` times, falling back to that of the first line. This skips one-off preambles and
    ignores stack traces.
    """
    text_without_codes = regexp_replace("error_text", _ERROR_CODE, " ")
    masked_text = lower(
        regexp_replace(text_without_codes, _VARIABLE_TOKEN, f" {_WILDCARD} ")
    )
    templates = transform(
        split(masked_text, r"\R"),
        lambda line: trim(regexp_replace(line, rf"[^\p{{L}}\p{{M}}{_WILDCARD}]+", " ")),
    )
    event_columns = ["event_id", "run_id", "error_code", "logged_at"]
    lines = materialize(
        _filter_error_events(events)
        .select(
            *event_columns,
            array_remove(array_distinct(templates), "").alias("templates"),
        )
        .distinct()
        .selectExpr(
            *event_columns, "posexplode_outer(templates) AS (line_no, template)"
        )
        .fillna({"line_no": 0, "template": NO_TEXT})
    )
    clusters = _cluster_templates(
        lines.groupBy("template").agg(count("*").alias("n_lines"))
    )
    sort_key = f"struct(support < {min_support}, line_no)"
    return (
        salted_join(lines, clusters, ["template"])
        .groupBy(*event_columns)
        .agg(expr(f"min_by(struct(family AS cause, template), {sort_key}) AS chosen"))
        .select(*event_columns, "chosen.*")
    )


def _cluster_templates(templates: DataFrame) -> DataFrame:
    """Return each template with its cluster label (``family``) and the cluster's ``support``.

    A template with four or more words is bucketed by each of its leave-one-word-out hashes, and a
    shorter one by its full hash. Templates that differ by one word therefore share a bucket. Each
    template is assigned to the most frequent template in its buckets, which avoids pairwise
    comparison.
    """
    word_hashes = (
        "transform(split(template, ' '), (word, place) -> xxhash64(word, place))"
    )
    bucket_keys = (
        "IF(size(hashes) < 4, array(whole), transform(hashes, one -> whole ^ one))"
    )
    bucketed = materialize(
        templates.withColumn("hashes", expr(word_hashes))
        .withColumn("whole", expr("aggregate(hashes, 0L, (all, one) -> all ^ one)"))
        .selectExpr(
            "xxhash64(template) AS template_id",
            "n_lines",
            f"explode({bucket_keys}) AS slot",
        )
    )
    representatives = bucketed.groupBy("slot").agg(
        expr("max(struct(n_lines, template_id)) AS leader")
    )
    assignments = materialize(
        salted_join(bucketed, representatives, ["slot"])
        .groupBy("template_id", "n_lines")
        .agg(expr("max(leader).template_id AS family_id"))
    )
    template_lookup = templates.selectExpr(
        "xxhash64(template) AS template_id", "template"
    )
    clusters = (
        assignments.groupBy("family_id")
        .agg(F.sum("n_lines").alias("support"))
        .join(template_lookup.toDF("family_id", "family"), "family_id")
    )
    members = salted_join(assignments, clusters, ["family_id"])
    return members.join(template_lookup, "template_id").select(
        "template", "family", "support"
    )


def summarize_causes(causes: DataFrame) -> DataFrame:
    """Aggregate ``assign_error_causes`` output per cause, with its most common code, if any."""
    most_common_codes = (
        causes.groupBy("cause", "error_code")
        .count()
        .groupBy("cause")
        .agg(expr("min_by(error_code, struct(-`count`, error_code)) AS usual_code"))
    )
    cause_stats = causes.groupBy("cause").agg(
        *_occurrence_aggregates(),
        expr("count_if(isnull(error_code)) AS n_uncoded"),
        count_distinct("run_id").alias("n_runs"),
        count_distinct("template").alias("n_wordings"),
        F.min("event_id").alias("example_event_id"),
    )
    return cause_stats.join(most_common_codes, "cause", "left")


def infer_error_codes(reports: DataFrame) -> DataFrame:
    """Extract the first ``error_code`` per ``report_id``, or infer one if the text has none.

    Each word in a report without a code votes for the codes it co-occurs with in other reports.
    Votes are proportional to co-occurrence counts and smoothed to down-weight rare words.
    ``is_inferred`` flags inferred codes. The code is null if no word has a vote.
    """
    words = array_distinct(
        regexp_extract_all(lower("error_text"), lit(r"\p{L}{3,}"), 0)
    )
    parsed = _with_error_code(reports).select(
        "report_id", "error_code", words.alias("words")
    )
    parsed = materialize(parsed.distinct())
    report_words = parsed.select(
        "report_id", "error_code", explode("words").alias("word")
    )
    votes = materialize(
        report_words.where("isnotnull(error_code)")
        .groupBy("word", "error_code")
        .agg(count("*").alias("n"))
        .withColumn("vote", expr("1000 * n div (2 + sum(n) OVER (PARTITION BY word))"))
        .where(col("vote") >= _MIN_VOTE_PER_MILLE)
    )
    inferred = (
        salted_join(
            report_words.where("isnull(error_code)").drop("error_code"), votes, ["word"]
        )
        .groupBy("report_id", "error_code")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("report_id")
        .agg(expr("min(struct(-votes, error_code)).error_code AS suggested"))
    )
    return parsed.join(inferred, "report_id", "left").selectExpr(
        "report_id",
        "coalesce(error_code, suggested) AS error_code",
        "isnotnull(suggested) AS is_inferred",
    )
