"""Send history follows group rules to their new positions. Rules and sends are made up for the tests."""

from dqremind.operators.state import carry_over_send_log, continued_rules

from .handmade import ts

RULES = "project_id long, rule_id int, usernames array<string>, group_ids array<long>, days int, frequency int, condition int, details boolean"


def _rules(spark, *users):
    return spark.createDataFrame([(1, i, names, [], None, 7, 1, False) for i, names in enumerate(users)], RULES)


def test_history_follows_its_rule(spark):
    old = _rules(spark, ["gone"], ["ana"], None, ["ana"])
    new = _rules(spark, ["ana"], ["new"], ["ana"], None)
    continued = continued_rules(old, new)
    assert sorted((r.old_rule_id, r.rule_id) for r in continued.collect()) == [(1, 0), (2, 3), (3, 2)]

    day = ts("2026-01-01 08:00:00")
    sends = [(day, 1, "group", i, day) for i in (0, 1, 1, 2, 9)] + [(day, 1, "owner", -1, day)]
    log = spark.createDataFrame(sends, "as_of timestamp_ntz, project_id long, kind string, rule_id int, sent timestamp_ntz")
    kept, left_out = carry_over_send_log(log, continued)
    assert sorted((r.kind, r.old_rule_id, r.rule_id) for r in kept.collect()) == [("group", 1, 0), ("group", 2, 3), ("owner", -1, -1)]
    assert sorted(r.rule_id for r in left_out.collect()) == [0, 9]
