"""Reminder rules: reading the settings store, normalising, and due times.

Each project's settings are one JSON object. The owner rule's values are
single values or one-element lists; the group rules are parallel lists in
which position *i* of every list belongs to rule *i*, driven by the
``frequency`` list. The JSON is parsed once into Spark's ``VARIANT`` type
and each key is read on its own, so one malformed value only affects that
value.

Rules are rows (``project_id``, ``rule_id``); owner rules use ``rule_id``
-1. Due times are evaluated at one explicit ``as_of`` for every rule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqremind.functions import (
    day_start,
    is_blank_token,
    leading_int,
    parse_wallclock,
    plus_days,
    plus_hours,
    trunc_hour,
    trunc_minute,
    ts_literal,
)
from dqremind.operators.issues import enabled_projects

OWNER_RULE_ID = -1

# Keys of the group-rule lists that must line up with ``frequency``.
GROUP_LIST_KEYS = ["user", "dag", "days", "condition", "details", "sent"]


def _doc() -> Column:
    return F.col("doc")


def _get(path: str, target: str) -> Column:
    return F.try_variant_get(_doc(), path, target)


def _is_list(path: str) -> Column:
    return _get(path, "array<variant>").isNotNull()


def _first_or_value(key: str, target: str = "string") -> Column:
    """A setting stored either as a bare value or as a one-element list."""
    return F.when(_is_list(f"$.{key}"), _get(f"$.{key}[0]", target)).otherwise(_get(f"$.{key}", target))


def parse_settings(project_settings: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed settings) and ``parsed`` (it is a JSON object)."""
    # A parser stops after the first value; as an element between others, text that goes on is an error.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("settings"), F.lit(',"end of settings"]')))
    values = F.try_variant_get(whole, "$", "array<variant>")
    complete = (F.size(values) == 2) & (F.try_variant_get(F.get(values, F.lit(1)), "$", "string") == "end of settings")
    doc = F.when(complete, F.get(values, F.lit(0)))
    return project_settings.select("project_id", "settings", doc.alias("doc")).withColumn(
        "parsed",
        F.coalesce(F.schema_of_variant(_doc()).startswith("OBJECT"), F.lit(False)),
    )


def _owner_switch() -> Column:
    """The owner switch: on only for ``true`` or a list that begins with ``true``."""
    values = _get("$.self_send", "array<variant>")
    value = F.when(values.isNotNull(), F.get(values, F.lit(0))).otherwise(_get("$.self_send", "variant"))
    is_boolean = F.schema_of_variant(value) == F.lit("BOOLEAN")
    return F.coalesce(F.when(is_boolean, F.try_variant_get(value, "$", "boolean")), F.lit(False))


def unpack_owner_rules(project_settings: DataFrame) -> DataFrame:
    """One owner rule per readable settings row, values kept as text."""
    parsed = parse_settings(project_settings).where("parsed")
    return parsed.select(
        "project_id",
        _owner_switch().alias("switch"),
        _first_or_value("self_frequency").alias("frequency"),
        _first_or_value("self_hour").alias("hour"),
        _first_or_value("self_sent").alias("sent"),
    )


def rejected_settings(project_settings: DataFrame) -> DataFrame:
    """The settings rows that hold no JSON object and therefore no rules."""
    return parse_settings(project_settings).where(~F.col("parsed")).select("project_id", "settings")


def _element(key: str, target: str) -> Column:
    """Element ``rule_id`` of the group list ``key`` (null when the list is short or absent)."""
    items = _get(f"$.{key}", "array<variant>")
    return F.try_variant_get(F.get(items, F.col("rule_id")), "$", target)


def _boolean_element(key: str) -> Column:
    """Element ``rule_id`` of the group list ``key`` when it is a JSON boolean, else null."""
    item = F.get(_get(f"$.{key}", "array<variant>"), F.col("rule_id"))
    return F.when(F.schema_of_variant(item) == F.lit("BOOLEAN"), F.try_variant_get(item, "$", "boolean"))


def unpack_group_rules(project_settings: DataFrame) -> DataFrame:
    """One group rule per position of the ``frequency`` list, values kept as text."""
    parsed = parse_settings(project_settings).where("parsed")
    exploded = parsed.select(
        "project_id",
        "doc",
        F.posexplode(_get("$.frequency", "array<variant>")).alias("rule_id", "frequency_value"),
    ).withColumn("rule_id", F.col("rule_id").cast("int"))
    return exploded.select(
        "project_id",
        "rule_id",
        _element("user", "array<string>").alias("usernames"),
        _element("dag", "array<string>").alias("group_ids"),
        _element("days", "string").alias("days"),
        F.try_variant_get(F.col("frequency_value"), "$", "string").alias("frequency"),
        _element("condition", "string").alias("condition"),
        _boolean_element("details").alias("details"),
        _element("sent", "string").alias("sent"),
    )


def _is_blank_text(col: Column) -> Column:
    return F.coalesce(col.rlike(r"^\s*$"), F.lit(True))


def normalize_owner_rules(owner_rules: DataFrame) -> DataFrame:
    """Typed owner rules: default frequency 7 and hour 9, lenient integers, hour in 0..23."""
    hour = F.coalesce(leading_int(F.col("hour")), F.lit(9))
    return owner_rules.select(
        "project_id",
        F.coalesce(F.col("switch"), F.lit(False)).alias("enabled"),
        F.when(_is_blank_text(F.col("frequency")), F.lit(7))
        .otherwise(leading_int(F.col("frequency")))
        .alias("frequency"),
        F.least(F.greatest(hour, F.lit(0)), F.lit(23)).alias("hour"),
        parse_wallclock(F.col("sent")).alias("sent"),
    )


def clean_usernames(col: Column) -> Column:
    """Listed usernames without null, ``""`` and ``"0"``, without repeats, sorted."""
    kept = F.filter(F.coalesce(col, F.array().cast("array<string>")), lambda u: ~is_blank_token(u))
    return F.array_sort(F.array_distinct(kept))


def clean_group_ids(col: Column) -> Column:
    """Group ids written as whole numbers other than 0, as numbers, without repeats, sorted."""
    numeric = F.filter(
        F.coalesce(col, F.array().cast("array<string>")),
        lambda g: F.coalesce(g.rlike(r"^[+-]?[0-9]+$"), F.lit(False)),
    )
    as_numbers = F.transform(numeric, lambda g: g.try_cast("bigint"))
    kept = F.filter(as_numbers, lambda g: F.coalesce(g != F.lit(0), F.lit(False)))
    return F.array_sort(F.array_distinct(kept))


def normalize_group_rules(group_rules: DataFrame) -> DataFrame:
    """Typed group rules with cleaned audiences and coded settings."""
    frequency = F.col("frequency")
    condition = F.col("condition")
    return group_rules.select(
        "project_id",
        "rule_id",
        clean_usernames(F.col("usernames")).alias("usernames"),
        clean_group_ids(F.col("group_ids")).alias("group_ids"),
        F.coalesce(leading_int(F.col("days")), F.lit(0)).alias("days"),
        F.when(is_blank_token(frequency), F.lit(None).cast("int"))
        .otherwise(leading_int(frequency))
        .alias("frequency"),
        F.when(is_blank_token(condition), F.lit(None).cast("int"))
        .when(condition == F.lit("1"), F.lit(1))
        .otherwise(F.lit(2))
        .alias("condition"),
        F.coalesce(F.col("details"), F.lit(False)).alias("details"),
        parse_wallclock(F.col("sent")).alias("sent"),
    )


def is_complete_rule() -> Column:
    """A group rule is complete with a condition, a frequency and some user or group."""
    return (
        F.col("condition").isNotNull()
        & F.col("frequency").isNotNull()
        & ((F.size("usernames") > 0) | (F.size("group_ids") > 0))
    )


def valid_group_rules(group_rules: DataFrame, projects: DataFrame) -> DataFrame:
    """Complete group rules of enabled projects."""
    enabled = enabled_projects(projects).select("project_id")
    return group_rules.join(enabled, "project_id", "left_semi").where(is_complete_rule())


def rule_last_sent(
    owner_rules: DataFrame,
    group_rules: DataFrame,
    send_log: DataFrame,
    as_of: str | _dt.datetime,
) -> DataFrame:
    """Every rule's last send: the latest logged stamp before ``as_of``, else its own.

    Log rows from ``as_of`` itself or later are ignored, so a retried run
    never sees its own stamps. Log rows of rules no longer in the settings
    find no partner and drop out.
    """
    rules = owner_rules.select(
        "project_id", F.lit("owner").alias("kind"), F.lit(OWNER_RULE_ID).alias("rule_id"), "sent"
    ).unionByName(group_rules.select("project_id", F.lit("group").alias("kind"), "rule_id", "sent"))
    logged = (
        send_log.where(F.col("as_of") < ts_literal(as_of))
        .groupBy("project_id", "kind", "rule_id")
        .agg(F.max("sent").alias("logged"))
    )
    return rules.join(logged, ["project_id", "kind", "rule_id"], "left").select(
        "project_id",
        "kind",
        "rule_id",
        F.coalesce("logged", "sent").alias("sent"),
        F.col("logged").isNotNull().alias("from_log"),
    )


def _last_sent_of(last_sent: DataFrame, kind: str) -> DataFrame:
    return last_sent.where(F.col("kind") == kind).select(
        "project_id", "rule_id", F.col("sent").alias("last_sent")
    )


def owner_slot(sent: Column, frequency: Column) -> Column:
    """The hour from which an owner rule may send again."""
    return trunc_hour(plus_days(sent, frequency))


def due_owner_rules(
    owner_rules: DataFrame, last_sent: DataFrame, projects: DataFrame, as_of: str | _dt.datetime
) -> DataFrame:
    """Switched-on owner rules of enabled projects that are due at ``as_of``.

    Due when never sent, or when the slot is not after today's sending hour
    (midnight of ``as_of``'s date plus ``hour`` hours). The time of day of
    ``as_of`` itself is not consulted.
    """
    enabled = enabled_projects(projects).select("project_id")
    last = _last_sent_of(last_sent, "owner").drop("rule_id")
    rules = (
        owner_rules.where("enabled")
        .join(enabled, "project_id", "left_semi")
        .drop("sent")
        .join(last, "project_id", "left")
        .withColumn("slot", owner_slot(F.col("last_sent"), F.col("frequency")))
    )
    today_hour = plus_hours(day_start(ts_literal(as_of)), F.col("hour"))
    due = F.col("last_sent").isNull() | (F.col("slot") <= today_hour)
    return rules.where(due).select(
        "project_id", "frequency", "hour", F.col("last_sent").alias("sent"), "slot"
    )


def group_next_due(sent: Column, frequency: Column) -> Column:
    """The minute from which a group rule may send again."""
    return trunc_minute(plus_days(sent, frequency))


def due_group_rules(valid_rules: DataFrame, last_sent: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Valid group rules never sent, or whose interval has passed to the minute."""
    last = _last_sent_of(last_sent, "group")
    rules = valid_rules.select("project_id", "rule_id", "frequency").join(
        last, ["project_id", "rule_id"], "left"
    )
    due = F.col("last_sent").isNull() | (
        trunc_minute(ts_literal(as_of)) >= group_next_due(F.col("last_sent"), F.col("frequency"))
    )
    return rules.where(due).select("project_id", "rule_id", F.col("last_sent").alias("sent"))


def _next_midnight_at_or_after(ts: Column) -> Column:
    start = day_start(ts)
    return F.when(ts == start, start).otherwise(plus_days(start, F.lit(1)))


def rule_next_due(
    owner_rules: DataFrame, valid_rules: DataFrame, last_sent: DataFrame, projects: DataFrame
) -> DataFrame:
    """The earliest time each usable rule becomes due; null when never sent.

    A rule is due at ``as_of`` exactly when ``next_due`` is null or not after
    ``as_of``. For an owner rule that is the first midnight at or after its
    slot minus its sending hour, since only the date of ``as_of`` counts.
    """
    enabled = enabled_projects(projects).select("project_id")
    owner_last = _last_sent_of(last_sent, "owner").drop("rule_id")
    owners = (
        owner_rules.where("enabled")
        .join(enabled, "project_id", "left_semi")
        .drop("sent")
        .join(owner_last, "project_id", "left")
    )
    owner_due = _next_midnight_at_or_after(
        plus_hours(owner_slot(F.col("last_sent"), F.col("frequency")), -F.col("hour"))
    )
    owner_rows = owners.select(
        "project_id",
        F.lit("owner").alias("kind"),
        F.lit(OWNER_RULE_ID).alias("rule_id"),
        F.col("last_sent").alias("sent"),
        owner_due.alias("next_due"),
    )
    group_rows = valid_rules.select("project_id", "rule_id", "frequency").join(
        _last_sent_of(last_sent, "group"), ["project_id", "rule_id"], "left"
    ).select(
        "project_id",
        F.lit("group").alias("kind"),
        "rule_id",
        F.col("last_sent").alias("sent"),
        group_next_due(F.col("last_sent"), F.col("frequency")).alias("next_due"),
    )
    return owner_rows.unionByName(group_rows)


def settings_audit(project_settings: DataFrame, projects: DataFrame) -> DataFrame:
    """Per settings row: does it parse, how many group rules, what will be ignored.

    All rules of a disabled or unknown project are ignored.
    """
    parsed = parse_settings(project_settings)
    hour_text = _first_or_value("self_hour")
    hour_digits = F.regexp_extract(hour_text, r"^\s*([+-]?[0-9]+)", 1)
    hour_value = leading_int(hour_text)
    hour_adjusted = hour_text.isNotNull() & (
        (hour_digits == F.lit("")) | (hour_value < F.lit(0)) | (hour_value > F.lit(23))
    )
    n_rules = F.coalesce(F.size(_get("$.frequency", "array<variant>")), F.lit(0))
    ragged = F.lit(False)
    for key in GROUP_LIST_KEYS:
        length = F.size(_get(f"$.{key}", "array<variant>"))
        ragged = ragged | F.coalesce(length != n_rules, F.lit(False))

    rules = normalize_group_rules(unpack_group_rules(project_settings))
    valid = valid_group_rules(rules, projects).select("project_id", "rule_id")
    invalid = rules.join(valid, ["project_id", "rule_id"], "left_anti").groupBy("project_id").agg(
        F.count("*").cast("int").alias("invalid_rules")
    )
    audit = parsed.select(
        "project_id",
        "parsed",
        F.when(F.col("parsed"), _owner_switch()).alias("owner_on"),
        F.when(F.col("parsed"), hour_adjusted).alias("hour_adjusted"),
        F.when(F.col("parsed"), n_rules.cast("int")).alias("group_rules"),
        F.when(F.col("parsed"), ragged).alias("ragged"),
    )
    return audit.join(invalid, "project_id", "left").select(
        "project_id",
        "parsed",
        "owner_on",
        "hour_adjusted",
        "group_rules",
        "ragged",
        F.when(F.col("parsed"), F.coalesce("invalid_rules", F.lit(0))).alias("invalid_rules"),
    )


def with_send_times(project_settings: DataFrame, send_times: DataFrame) -> DataFrame:
    """The settings store with new last send times (``project_id``, ``kind``, ``rule_id``, ``sent``).

    Returns one row per settings row: the owner rule's and the group rules' send times as text, and
    the settings with the new times in place. Settings without a new time stay exactly as stored.
    """
    text = F.substring(F.max("sent").cast("string"), 1, 16)
    times = send_times.groupBy("project_id", "kind", "rule_id").agg(text.alias("time"))
    is_group = F.col("kind") == "group"
    times = times.groupBy("project_id").agg(
        F.max(F.when(~is_group, F.col("time"))).alias("owner_time"),
        F.map_from_entries(F.collect_list(F.when(is_group, F.struct("rule_id", "time")))).alias("group_times"),
    )
    stored = _get("$.sent", "array<variant>")
    n_rules = F.coalesce(F.size(_get("$.frequency", "array<variant>")), F.lit(0))

    def each(count: Column, value) -> Column:
        places = F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, value)

    def new_time(rule_id: Column) -> Column:
        return F.try_element_at("group_times", rule_id)

    new_list = each(
        F.greatest(n_rules, F.coalesce(F.size(stored), F.lit(0))),
        lambda i: F.coalesce(new_time(i).cast("variant"), F.get(stored, i)),
    )
    has_group_times = F.coalesce(F.size("group_times") > 0, F.lit(False))
    has_owner_time = F.col("owner_time").isNotNull()
    nothing = F.create_map().cast("map<string,variant>")
    kept = F.map_filter(
        _get("$", "map<string,variant>"),
        lambda k, v: ~((has_owner_time & (k == "self_sent")) | (has_group_times & (k == "sent"))),
    )
    updated = F.map_concat(
        kept,
        F.when(has_owner_time, F.create_map(F.lit("self_sent"), F.col("owner_time").cast("variant"))).otherwise(nothing),
        F.when(has_group_times, F.create_map(F.lit("sent"), new_list.cast("variant"))).otherwise(nothing),
    )
    old_text = lambda i: F.try_variant_get(F.get(stored, i), "$", "string")
    return parse_settings(project_settings).join(times, "project_id", "left").select(
        "project_id",
        F.when(F.col("parsed"), F.coalesce("owner_time", _first_or_value("self_sent"))).alias("self_sent"),
        F.when(F.col("parsed"), each(n_rules, lambda i: F.coalesce(new_time(i), old_text(i)))).alias("sent"),
        F.when(F.col("parsed") & (has_owner_time | has_group_times), F.to_json(updated)).otherwise(F.col("settings")).alias("settings"),
    )


def without_send_times(project_settings: DataFrame, rules: DataFrame) -> DataFrame:
    """The settings store without the stored send times of ``rules`` (``project_id``, ``kind``, ``rule_id``).

    Settings of projects without such a rule, and all their other values, stay as stored.
    """
    is_owner = F.col("kind") == "owner"
    cleared = rules.groupBy("project_id").agg(
        F.bool_or(is_owner).alias("clear_owner"), F.collect_set(F.when(~is_owner, F.col("rule_id"))).alias("clear_group")
    )
    times = F.transform(
        _get("$.sent", "array<variant>"),
        lambda time, i: F.when(~F.array_contains("clear_group", i), time),
    )
    has_group = F.size("clear_group") > 0
    values = F.map_filter(
        _get("$", "map<string,variant>"),
        lambda k, v: ~((F.col("clear_owner") & (k == "self_sent")) | (has_group & (k == "sent"))),
    )
    nothing = F.create_map().cast("map<string,variant>")
    updated = F.map_concat(values, F.when(has_group, F.create_map(F.lit("sent"), times.cast("variant"))).otherwise(nothing))
    return parse_settings(project_settings).join(cleared, "project_id", "left").select(
        "project_id",
        F.when(F.col("parsed") & F.col("clear_owner").isNotNull(), F.to_json(updated)).otherwise(F.col("settings")).alias("settings"),
    )
