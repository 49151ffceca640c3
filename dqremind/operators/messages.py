"""Message texts: project links, the short summary and the detail table.

Everything that comes from the data is HTML-escaped; nulls print as empty
text. Numbers are written in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqremind.functions import html_escape
from dqremind.operators.issues import enabled_projects

SUMMARY_LEAD = "Data-quality issues in "
SUMMARY_TAIL = " are still open and waiting for your response. Please review them."

DETAIL_HEADER = (
    "<table><thead><tr><th>Record</th><th>Field</th><th>Event</th>"
    "<th>Instance</th><th>Comment</th></tr></thead><tbody>"
)
DETAIL_FOOTER = "</tbody></table>"

# How much text a task gets when messages are dealt out.
TEXT_BYTES = 16 << 20


def project_links(projects: DataFrame, url_template: str) -> DataFrame:
    """Each enabled project's open-issue URL and an anchor with its escaped title.

    Every ``{pid}`` in ``url_template`` is replaced by the project id.
    """
    url = F.replace(F.lit(url_template), F.lit("{pid}"), F.col("project_id").cast("string"))
    anchor = F.concat(
        F.lit('<a href="'),
        html_escape(F.col("url")),
        F.lit('">'),
        html_escape(F.coalesce(F.col("title"), F.lit(""))),
        F.lit("</a>"),
    )
    return (
        enabled_projects(projects)
        .withColumn("url", url)
        .select("project_id", "url", anchor.alias("anchor"))
    )


def summary_messages(links: DataFrame) -> DataFrame:
    """The short reminder text of each project: one sentence with its link."""
    body = F.concat(F.lit(SUMMARY_LEAD), F.col("anchor"), F.lit(SUMMARY_TAIL))
    return links.select("project_id", body.alias("body"))


def _cell(value: Column) -> Column:
    return F.concat(F.lit("<td>"), html_escape(F.coalesce(value.cast("string"), F.lit(""))), F.lit("</td>"))


def _item_row(item: Column) -> Column:
    return F.concat(
        F.lit("<tr>"),
        _cell(item["record"]),
        _cell(item["field_name"]),
        _cell(item["event_id"]),
        _cell(item["instance"]),
        _cell(item["comment"]),
        F.lit("</tr>"),
    )


def detail_messages(digest: DataFrame, summaries: DataFrame) -> DataFrame:
    """A rule's summary followed by an HTML table of its matched issues."""
    table = F.concat(
        F.lit(DETAIL_HEADER),
        F.array_join(F.transform(F.col("items"), _item_row), ""),
        F.lit(DETAIL_FOOTER),
    )
    return digest.join(summaries, "project_id").select(
        "project_id", "rule_id", F.concat(F.col("body"), table).alias("body")
    )


def addressed(recipients: DataFrame, bodies: DataFrame) -> DataFrame:
    """Each recipient with the body of their rule, dealt out by the length of the text.

    All recipients of a rule get the same body. A rule that lists a whole project has a long
    one, and often many recipients, so they are split into shares of about ``TEXT_BYTES``.
    """
    rule = ["project_id", "rule_id"]
    sizes = bodies.groupBy(*rule).agg(F.sum(F.octet_length("body")).alias("size"))
    texts = recipients.groupBy(*rule).agg(F.count("*").alias("n")).join(sizes, rule)
    texts = texts.select(*rule, (F.col("n") * F.coalesce("size", F.lit(0))).alias("text"))
    # Twice as many tasks as shares, so that few tasks get several.
    tasks = 2 * int(texts.agg(F.sum("text")).first()[0] or 0) // TEXT_BYTES + 1
    shares = texts.select(*rule, F.floor(F.col("text") / TEXT_BYTES + 1).alias("shares"))
    dealt = recipients.join(shares, rule).withColumn("share", F.pmod(F.xxhash64("username"), "shares")).drop("shares")
    copies = text_copies(bodies.join(shares, rule), tasks)
    key = [*rule, "share"]
    return dealt.repartition(tasks, *key).join(copies.repartition(tasks, *key), key).drop("share")


def text_copies(bodies: DataFrame, tasks: int) -> DataFrame:
    """Each rule's body once for every ``share`` from 0 to ``shares`` - 1.

    A long body may need hundreds of copies, more than one task can hold. So a few copies are
    made first and sent to different tasks, and each of these makes its part of the rest.
    """
    rule = ["project_id", "rule_id"]
    part = F.ceil(F.sqrt("shares"))
    firsts = bodies.withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1, part)))
    last = F.least(F.col("first") + part, F.col("shares")) - 1
    return firsts.repartition(tasks, *rule, "first").withColumn("share", F.explode(F.sequence("first", last))).drop("shares", "first")


def dealt_out(messages: DataFrame) -> DataFrame:
    """The same messages, dealt out so that no task gets more text than it can write.

    A stored text that many people get takes little room, so a task that reads some files of a
    usual size may end up with hundreds of megabytes of text.
    """
    text = messages.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    if text <= TEXT_BYTES:
        return messages
    return messages.repartition(2 * text // TEXT_BYTES + 1, "as_of", "project_id", "kind", "rule_id", "username")
