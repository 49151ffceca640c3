"""One reminder run: both paths for every enabled project at one ``as_of``.

:class:`ReminderRun` wires the operators together lazily. Each property is
a DataFrame built once per run object, so the same sub-plans (latest
entries, roster, rules) are shared by every output and Spark can reuse
their shuffles inside one query.

Owner path: for each enabled project with a due owner rule, one message per
distinct owner of an open assigned issue who is on the roster with an
address. Group path: for each fired group rule, one message per audience
member on the roster with an address. Duplicates are only removed within a
rule, so one person may receive several messages in a run.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.functions import nonempty, ts_literal
from dqremind.operators import audience as aud
from dqremind.operators import issues as iss
from dqremind.operators import matching as mat
from dqremind.operators import messages as msg
from dqremind.operators import roster as ros
from dqremind.operators import rules as rul
from dqremind.operators import state as st
from dqremind.schemas import OUTBOX_COLUMNS, SEND_LOG_COLUMNS, UNDELIVERABLE_COLUMNS
from dqremind.session import checkpoint_root
from dqremind.sources.tables import TrackerTables

DEFAULT_SENDER = "dq-reminders@example.org"
DEFAULT_SUBJECT = "Data quality issue reminder"
DEFAULT_URL_TEMPLATE = "https://tracker.example.org/issues?pid={pid}&status=OPEN"


# Steps of a run whose result is the same at any time, whatever was sent before.
TIMELESS = [
    "issues", "assigned", "roster", "owner_rules", "group_rules", "valid_rules", "links", "summaries",
    "audience", "members", "deliverable", "awaiting",
]


@dataclass(frozen=True)
class MessageSettings:
    """Fixed parts of every message of a run."""

    sender: str = DEFAULT_SENDER
    subject: str = DEFAULT_SUBJECT
    url_template: str = DEFAULT_URL_TEMPLATE


class ReminderRun:
    """All decisions of one run over ``tables`` at the wall-clock time ``as_of``.

    ``tables.send_log`` is the log of earlier runs; rows with an ``as_of``
    not earlier than this run's are ignored, so a retry sees the same state.
    """

    def __init__(
        self,
        tables: TrackerTables,
        as_of: str | _dt.datetime,
        messages: MessageSettings | None = None,
        store: bool = True,
    ) -> None:
        self.t = tables
        self.as_of = as_of
        self.messages = messages or MessageSettings()
        self.store = store
        self._scratch: str | None = None

    def again(self, tables: TrackerTables, as_of: str | _dt.datetime) -> ReminderRun:
        """A run at another time over the same tables but for the send log; it shares what doesn't depend on these."""
        run = ReminderRun(tables, as_of, self.messages, self.store)
        run.__dict__.update({name: getattr(self, name) for name in TIMELESS})
        return run

    @property
    def scratch(self) -> str:
        """This run's own folder for intermediate tables, below the checkpoint folder."""
        if self._scratch is None:
            spark = self.t.projects.sparkSession
            self._scratch = os.path.join(checkpoint_root(spark), "dq-reminders", "runs", uuid.uuid4().hex)
        return self._scratch

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """Computes an intermediate table once and continues from the stored copy.

        Each stored step feeds several later steps and outputs. Writing it to
        the run's folder (shared by all executors) means it is computed once,
        later plans start from a small leaf with real size statistics (so the
        planner can broadcast it when it is small), and a lost executor does
        not force the history aggregation to be redone.
        """
        if not self.store:
            return df
        path = os.path.join(self.scratch, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    # -- shared inputs -------------------------------------------------
    @cached_property
    def issues(self) -> DataFrame:
        return iss.project_issues(self.t.statuses, self.t.projects)

    @cached_property
    def assigned(self) -> DataFrame:
        return iss.assigned_issues(self.issues)

    @cached_property
    def roster(self) -> DataFrame:
        return ros.project_roster(self.t.project_members, self.t.user_accounts)

    @cached_property
    def owner_rules(self) -> DataFrame:
        return self._stored(
            "owner_rules", rul.normalize_owner_rules(rul.unpack_owner_rules(self.t.project_settings))
        )

    @cached_property
    def group_rules(self) -> DataFrame:
        return self._stored(
            "group_rules", rul.normalize_group_rules(rul.unpack_group_rules(self.t.project_settings))
        )

    @cached_property
    def valid_rules(self) -> DataFrame:
        return self._stored("valid_rules", rul.valid_group_rules(self.group_rules, self.t.projects))

    @cached_property
    def last_sent(self) -> DataFrame:
        return self._stored("last_sent", rul.rule_last_sent(self.owner_rules, self.group_rules, self.t.send_log, self.as_of))

    @cached_property
    def links(self) -> DataFrame:
        return msg.project_links(self.t.projects, self.messages.url_template)

    @cached_property
    def summaries(self) -> DataFrame:
        return msg.summary_messages(self.links)

    # -- owner path ----------------------------------------------------
    @cached_property
    def due_owner(self) -> DataFrame:
        return self._stored("due_owner", rul.due_owner_rules(self.owner_rules, self.last_sent, self.t.projects, self.as_of))

    @cached_property
    def owner_targets(self) -> DataFrame:
        """Distinct owners of open assigned issues in projects with a due owner rule."""
        owners = (
            self.assigned.where("is_open")
            .join(self.due_owner.select("project_id"), "project_id", "left_semi")
            .select("project_id", F.col("assigned_user_id").alias("user_id"))
            .dropDuplicates(["project_id", "user_id"])
        )
        return owners.join(self.roster, ["project_id", "user_id"], "left")

    @cached_property
    def owner_outbox(self) -> DataFrame:
        reachable = self.owner_targets.where(nonempty(F.col("email")))
        return self._outbox(
            reachable.join(self.summaries, "project_id"),
            kind="owner",
            rule_id=F.lit(rul.OWNER_RULE_ID),
        )

    @cached_property
    def owner_undeliverable(self) -> DataFrame:
        """Owners of open issues in due projects who cannot be mailed.

        An assignee missing from the roster has no username in the project
        (``not_member``); one on it without an address is ``no_email``.
        """
        targets = self.owner_targets.where(~nonempty(F.col("email")))
        on_roster = F.col("username").isNotNull()
        reason = F.when(on_roster, F.lit("no_email")).otherwise(F.lit("not_member"))
        return targets.select(
            ts_literal(self.as_of).alias("as_of"),
            "project_id",
            F.lit("owner").alias("kind"),
            F.lit(rul.OWNER_RULE_ID).alias("rule_id"),
            "user_id",
            "username",
            reason.alias("reason"),
        )

    @cached_property
    def owner_state(self) -> DataFrame:
        return st.owner_state_updates(self.due_owner, self.assigned, self.as_of)

    # -- group path ----------------------------------------------------
    @cached_property
    def due_group(self) -> DataFrame:
        return self._stored("due_group", rul.due_group_rules(self.valid_rules, self.last_sent, self.as_of))

    @cached_property
    def due_rules(self) -> DataFrame:
        """Valid and due group rules with all their settings."""
        return self.valid_rules.join(
            self.due_group.select("project_id", "rule_id"), ["project_id", "rule_id"], "left_semi"
        )

    @cached_property
    def audience(self) -> DataFrame:
        return self._stored("audience", aud.rule_audience(self.valid_rules, self.t.group_members))

    @cached_property
    def members(self) -> DataFrame:
        return self._stored("members", aud.member_audience(self.audience, self.roster))

    @cached_property
    def deliverable(self) -> DataFrame:
        return aud.deliverable_recipients(self.members)

    @cached_property
    def awaiting(self) -> DataFrame:
        """Issues awaiting a response, without comments; these are fetched for digests only."""
        return self._stored("awaiting", iss.awaiting_issues(self.t.resolutions, self.t.statuses, self.t.projects))

    def _overdue(self, rules: DataFrame) -> DataFrame:
        """Overdue issues of some due rules, paired with each rule."""
        pairs = mat.scope_to_audience(self.awaiting, rules, self.members).unionByName(
            mat.scope_to_project(self.awaiting, rules, self.roster)
        )
        return mat.overdue_issues(pairs, self.due_group, self.valid_rules, self.as_of)

    @cached_property
    def overdue(self) -> DataFrame:
        return self._stored("overdue", self._overdue(self.due_rules))

    @cached_property
    def match_counts(self) -> DataFrame:
        """How many issues are overdue for each due rule that has any."""
        counts = mat.overdue_counts(self.awaiting, self.due_rules, self.members, self.roster, self.as_of)
        return self._stored("match_counts", counts)

    @cached_property
    def fired(self) -> DataFrame:
        return self._stored("fired", mat.fired_rules(self.match_counts, self.due_rules, self.audience))

    @cached_property
    def detail_matches(self) -> DataFrame:
        """Overdue issues of the fired rules that list them, in ranges of rule and issue numbered by ``part``."""
        detailed = self.fired.where("details").select("project_id", "rule_id")
        matches = self._overdue(self.due_rules.join(detailed, ["project_id", "rule_id"], "left_semi"))
        in_ranges = matches.repartitionByRange("project_id", "rule_id", "status_id")
        return self._stored("detail_matches", in_ranges.withColumn("part", F.spark_partition_id()))

    @cached_property
    def issue_details(self) -> DataFrame:
        """What a digest says about an issue, for the issues that some digest lists."""
        listed = self.awaiting.join(self.detail_matches.select("status_id"), "status_id", "left_semi")
        return iss.with_comments(listed, self.t.resolutions).select("status_id", "comment").join(
            self.t.statuses.select("status_id", "record", "field_name", "event_id", "instance"),
            "status_id",
        )

    @cached_property
    def digest(self) -> DataFrame:
        return mat.rule_digest(self.fired, self.detail_matches, self.issue_details)

    def digest_pages(self, size: int) -> DataFrame:
        """The digests in pages of ``size`` issues."""
        return mat.digest_pages(mat.digest_places(self.detail_matches, size), self.issue_details)

    @cached_property
    def detail_bodies(self) -> DataFrame:
        return msg.detail_messages(self.digest, self.summaries)

    @cached_property
    def group_bodies(self) -> DataFrame:
        """The body each fired rule sends: with the detail table when asked for."""
        plain = self.fired.where(~F.col("details")).join(self.summaries, "project_id").select(
            "project_id", "rule_id", "body"
        )
        return plain.unionByName(self.detail_bodies)

    @cached_property
    def group_recipients(self) -> DataFrame:
        """The people whom each fired rule can mail."""
        return self.deliverable.join(
            self.fired.select("project_id", "rule_id"), ["project_id", "rule_id"], "left_semi"
        )

    @cached_property
    def group_outbox(self) -> DataFrame:
        rows = self.group_recipients.join(self.group_bodies, ["project_id", "rule_id"])
        return self._outbox(rows, kind="group", rule_id=F.col("rule_id"))

    @cached_property
    def group_undeliverable(self) -> DataFrame:
        audience = self.audience.join(
            self.fired.select("project_id", "rule_id"), ["project_id", "rule_id"], "left_semi"
        )
        on_roster = audience.join(
            self.roster.select("project_id", "username", F.col("user_id").alias("member_id"), "email"),
            ["project_id", "username"],
            "left",
        )
        missed = on_roster.where(~nonempty(F.col("email")))
        reason = F.when(F.col("member_id").isNull(), F.lit("not_member")).otherwise(F.lit("no_email"))
        return missed.select(
            ts_literal(self.as_of).alias("as_of"),
            "project_id",
            F.lit("group").alias("kind"),
            "rule_id",
            F.col("member_id").alias("user_id"),
            "username",
            reason.alias("reason"),
        )

    @cached_property
    def group_state(self) -> DataFrame:
        return st.group_state_updates(self.fired, self.deliverable, self.as_of)

    # -- run outputs ---------------------------------------------------
    @cached_property
    def outbox(self) -> DataFrame:
        return self.owner_outbox.unionByName(self.group_outbox)

    def outbox_to_write(self, path: str | None = None) -> DataFrame:
        """The messages of both paths, or of one, with no more text in a task than it can write."""
        if path == "owner":
            return self.owner_outbox
        bodies = self._stored("group_bodies", self.group_bodies)
        group = self._outbox(msg.addressed(self.group_recipients, bodies), kind="group", rule_id=F.col("rule_id"))
        return group if path == "group" else self.owner_outbox.unionByName(group)

    @cached_property
    def undeliverable(self) -> DataFrame:
        return self.owner_undeliverable.unionByName(self.group_undeliverable).select(*UNDELIVERABLE_COLUMNS)

    @cached_property
    def state_updates(self) -> DataFrame:
        return self.owner_state.unionByName(self.group_state).select(*SEND_LOG_COLUMNS)

    @cached_property
    def send_times(self) -> DataFrame:
        """Every rule's last send after this run, as far as this run or the log knows it."""
        key = ["project_id", "kind", "rule_id"]
        stamped = self.state_updates.select(*key, F.col("sent").alias("stamped"))
        logged = F.when(F.col("from_log"), F.col("sent"))
        times = self.last_sent.join(stamped, key, "left").select(*key, F.coalesce("stamped", logged).alias("sent"))
        return times.where("sent IS NOT NULL")

    def _outbox(self, rows: DataFrame, kind: str, rule_id) -> DataFrame:
        m = self.messages
        return rows.select(
            ts_literal(self.as_of).alias("as_of"),
            "project_id",
            F.lit(kind).alias("kind"),
            rule_id.cast("int").alias("rule_id"),
            "username",
            F.col("email").alias("recipient"),
            F.lit(m.sender).alias("sender"),
            F.lit(m.subject).alias("subject"),
            "body",
        ).select(*OUTBOX_COLUMNS)


def _count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def reminder_run_summary(run: ReminderRun) -> DataFrame:
    """Per enabled project: awaiting issues, messages by path, unreachable people, stamps."""
    projects = iss.enabled_projects(run.t.projects).select("project_id")
    parts = [
        _count_by(run.awaiting, ["project_id"], "awaiting"),
        _count_by(run.assigned.where("is_open"), ["project_id"], "open_assigned"),
        _count_by(run.owner_outbox, ["project_id"], "owner_messages"),
        _count_by(run.group_outbox, ["project_id"], "group_messages"),
        _count_by(run.undeliverable, ["project_id"], "undeliverable"),
        _count_by(run.state_updates, ["project_id"], "stamped"),
    ]
    out = projects
    for part in parts:
        out = out.join(part, "project_id", "left")
    names = ["awaiting", "open_assigned", "owner_messages", "group_messages", "undeliverable", "stamped"]
    return out.select("project_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def rule_outcomes(run: ReminderRun) -> DataFrame:
    """What happened to every rule of every enabled project in this run."""
    enabled = iss.enabled_projects(run.t.projects).select("project_id")
    key = ["project_id", "kind", "rule_id"]
    owner_rows = run.owner_rules.join(enabled, "project_id", "left_semi").select(
        "project_id",
        F.lit("owner").alias("kind"),
        F.lit(rul.OWNER_RULE_ID).alias("rule_id"),
        F.col("enabled").alias("usable"),
    )
    valid_ids = run.valid_rules.select("project_id", "rule_id", F.lit(True).alias("valid"))
    group_rows = (
        run.group_rules.join(enabled, "project_id", "left_semi")
        .join(valid_ids, ["project_id", "rule_id"], "left")
        .select(
            "project_id",
            F.lit("group").alias("kind"),
            "rule_id",
            F.coalesce("valid", F.lit(False)).alias("usable"),
        )
    )
    rules = owner_rows.unionByName(group_rows)
    due = run.due_owner.select("project_id", F.lit("owner").alias("kind"), F.lit(rul.OWNER_RULE_ID).alias("rule_id")).unionByName(
        run.due_group.select("project_id", F.lit("group").alias("kind"), "rule_id")
    ).withColumn("due", F.lit(True))
    owner_matches = (
        run.assigned.where("is_open")
        .join(run.due_owner.select("project_id"), "project_id", "left_semi")
        .groupBy("project_id")
        .agg(F.countDistinct("status_id").alias("matches"))
        .select("project_id", F.lit("owner").alias("kind"), F.lit(rul.OWNER_RULE_ID).alias("rule_id"), "matches")
    )
    group_matches = run.match_counts.select(
        "project_id", F.lit("group").alias("kind"), "rule_id", F.col("n_matches").alias("matches")
    )
    out = (
        rules.join(due, key, "left")
        .join(owner_matches.unionByName(group_matches), key, "left")
        .join(_count_by(run.outbox, key, "messages"), key, "left")
        .join(_count_by(run.undeliverable, key, "undeliverable"), key, "left")
        .join(run.state_updates.select(*key, F.col("sent").alias("new_sent")), key, "left")
    )
    return out.select(
        "project_id",
        "kind",
        "rule_id",
        "usable",
        F.coalesce("due", F.lit(False)).alias("due"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("undeliverable", F.lit(0)).cast("bigint").alias("undeliverable"),
        "new_sent",
    )


def recipient_load(run: ReminderRun) -> DataFrame:
    """Messages per recipient address in one run, across rules and projects."""
    return run.outbox.groupBy("recipient").agg(
        F.count("*").alias("messages"),
        F.countDistinct("project_id").alias("projects"),
        F.countDistinct("project_id", "kind", "rule_id").alias("rules"),
        (F.max(F.col("kind") == "owner") & F.max(F.col("kind") == "group")).alias("both_paths"),
    ).select(ts_literal(run.as_of).alias("as_of"), "recipient", "messages", "projects", "rules", "both_paths")
