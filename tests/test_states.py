"""State periods, day-end totals, merge conflicts and header checks on small made-up tables."""

from __future__ import annotations

import datetime as dt

from landgate.operators import states
from landgate.operators.validation import header_conformance
from landgate.plans import landing, messages

COMM = "comm_id string, file_id long, user_id string, estado string, channel string, event_at timestamp"


def at(day, hour=0):
    return dt.datetime(2026, 10, day, hour)


def comm(spark):
    rows = [
        ("a", 1, "7", "Enviado", None, at(1, 5)), ("a", 1, "7", " ENVIADO", None, at(1, 6)), ("a", 2, "7", "leido", None, at(3)),
        ("a", 2, "7", "Fallido", None, at(3)), ("a", 3, "7", "enviado", None, at(4)), ("a", 3, "7", "enviado", None, at(4)),
        ("b", 1, None, "Fallido", None, at(1, 9)), ("b", 1, None, "Rebotado", None, at(1, 23)), ("b", 1, None, None, None, at(9)),
        ("c", 1, None, "Enviado", None, None), ("a", 4, "7", "Rebotado", None, at(4)),
    ]
    return spark.createDataFrame(rows, COMM)


def test_periods_and_day_ends(spark):
    periods = states.state_periods(comm(spark))
    found = {(r.comm_id, r.valid_from): (r.estado, r.valid_to, r.is_current) for r in periods.collect()}
    assert found == {("a", at(1, 5)): ("Enviado", at(3), False), ("a", at(3)): ("Leído", at(4), False),
                     ("a", at(4)): ("Rebotado", None, True), ("b", at(1, 9)): ("Fallido", at(1, 23), False),
                     ("b", at(1, 23)): ("Rebotado", None, True)}
    ends = {(r.day.day, r.estado): r.n_messages for r in states.states_at_day_end(periods).collect()}
    assert ends == {(1, "Enviado"): 1, (1, "Rebotado"): 1, (3, "Leído"): 1, (3, "Rebotado"): 1, (4, "Rebotado"): 2}


def test_conflicts_within_one_landing(spark):
    files = spark.createDataFrame([(1, "f", at(2)), (2, "f", at(5)), (3, "f", at(6)), (4, "f", at(6, 3))],
                                  "file_id long, entity string, updated_at timestamp")
    found = {(r.comm_id, r.event_at): (r.landing_day, r.estados, r.n_rows, r.file_ids)
             for r in states.merge_key_conflicts(comm(spark), files).collect()}
    assert found == {("a", at(3)): (dt.date(2026, 10, 5), ["Leído", "Fallido"], 2, [2]),
                     ("a", at(4)): (dt.date(2026, 10, 6), ["Rebotado", "Enviado"], 3, [3, 4])}


def test_headers(spark):
    lines = ["﻿id,user,cost\r", 'user;"id";cost;lote', "id,ID,user,id", None, ""]
    files = spark.createDataFrame([(i, "f", 1, ";" if i == 1 else ",") for i in range(5)], "file_id long, entity string, contract_id long, sep string")
    first = spark.createDataFrame([(i, x) for i, x in enumerate(lines) if x is not None], "file_id long, line string")
    contracts = spark.createDataFrame([(1, ["id", "user", "cost"])], "contract_id long, names array<string>")
    found = {r.file_id: tuple(r)[2:] for r in header_conformance(files, first, contracts).collect()}
    assert found == {0: (["id", "user", "cost"], [], [], True, True), 1: (["user", "id", "cost", "lote"], [], ["lote"], False, False),
                     2: (["id", "ID", "user", "id"], ["cost"], ["ID", "id"], False, False), 3: (None,) * 5,
                     4: ([""], ["id", "user", "cost"], [""], False, False)}


def test_whole_tables(spark, sf0001):
    periods = messages.message_state_history(spark, sf0001)
    assert periods.where("is_current").count() == periods.select("comm_id").distinct().count() > 0
    totals = [r[0] for r in messages.states_at_day_end(spark, sf0001).groupBy("day").sum("n_messages").orderBy("day").select("sum(n_messages)").collect()]
    assert totals == sorted(totals) and totals[-1] == periods.where("is_current").count()
    assert messages.merge_key_conflicts(spark, sf0001).count() > 0
    headers = landing.csv_header_conformance(spark, sf0001)
    assert headers.count() == headers.select("file_id").distinct().count() > headers.where("conforms").count() > 0
