"""Triggers match by address, type with subtype and arrived units; the history agrees with its reference SQL."""

from callboard.jobs import triggers as jobs
from callboard.plans.triggers import redundant_triggers, trigger_matches
from callboard.sources.schemas import BOARD, TRIGGERS
from tests.compare import assert_same_rows


def board_row(eid, tycod, sub_tycod, units, street):
    values = {"eid": eid, "num_1": f"N{eid}", "tycod": tycod, "sub_tycod": sub_tycod, "unit_count": units,
              "estnum": "12", "efeanme": street, "efeatyp": "st"}
    return tuple(values.get(f.name) for f in BOARD)


def test_each_kind_of_trigger(spark):
    board = spark.createDataFrame([
        board_row(1, "FIRE", "PI", 4, "elm"), board_row(2, "FIRE", None, None, "oak"), board_row(3, "MVA", "PI", 1, "ash")], BOARD)
    triggers = spark.createDataFrame([
        (10, 1, " 12 elm st", None, None, None), (11, 1, "12 ELM ST", "MVA", None, None),
        (20, 2, None, "FIRE", "PI", None), (21, 2, None, "FIRE", None, None), (22, 2, None, None, "PI", 2),
        (30, 3, None, None, None, 4), (31, 3, None, None, None, 0), (40, 4, "", None, None, None),
        (30, 3, None, None, None, 4)], TRIGGERS)
    found = sorted((r.trigger_id, r.eid) for r in trigger_matches(board, triggers).collect())
    assert found == [(10, 1), (20, 1), (21, 1), (21, 2), (22, 1), (30, 1), (31, 1), (31, 3)]


def test_history_matches_reference(spark, sf001, odd):
    for location in (sf001, odd):
        assert_same_rows(jobs.trigger_history(spark, location), location, "trigger_history")


def test_redundant_triggers(spark):
    rows = [
        (1, 1, "12 ELM ST", "FIRE", "PI", 4), (2, 1, None, "FIRE", None, 3), (3, 1, None, "FIRE", "PI", None), (4, 1, None, None, None, 2),
        (5, 2, "12 ELM ST", None, None, None), (6, 2, " 12 elm st", None, None, None), (5, 2, "12 ELM ST", None, None, None),
        (5, 2, "12 ELM ST", "MVA", None, None), (7, 3, None, None, None, None), (8, 3, "", "MVA", None, None), (9, 4, None, "MVA", None, None)]
    found = {(r.trigger_id, r.tycod): r.covered_by for r in redundant_triggers(spark.createDataFrame(rows, TRIGGERS)).collect()}
    # 2 covers 1 too, but is itself covered by 4; subscribers don't cover each other
    assert found == {(1, "FIRE"): 3, (2, "FIRE"): 4, (6, None): 5, (5, "MVA"): 5}


def test_redundant_triggers_match_reference(spark, sf001, odd):
    for location in (sf001, odd):
        assert_same_rows(jobs.redundant_triggers(spark, location), location, "redundant_triggers")
