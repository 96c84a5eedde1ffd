"""Schema comparison: nested rules and properties."""

from __future__ import annotations


from hypothesis import given, settings
from hypothesis import strategies as st

from landgate.operators.schema import nested_schema_diff, schema_diff

CONTRACT = [
    (["id"], "bigint"),
    (["buyer"], "struct<name:string,address:struct<nation:int>>"),
    (["buyer", "name"], "string"),
    (["buyer", "address"], "struct<nation:int>"),
    (["buyer", "address", "nation"], "int"),
    (["items"], "array<struct<sku:bigint,qty:double>>"),
    (["items", "sku"], "bigint"),
    (["items", "qty"], "double"),
    (["tags"], "array<string>"),
    (["attrs"], "map<string,string>"),
]


def frames(spark, files: dict[int, list]):
    contract = spark.createDataFrame([(1, p, t) for p, t in CONTRACT], "contract_id long, path array<string>, data_type string")
    fields = spark.createDataFrame([(fid, p, t) for fid, fs in files.items() for p, t in fs] or [(0, ["x"], "int")],
                                   "file_id long, path array<string>, data_type string")
    catalog = spark.createDataFrame([(fid, 1) for fid in files], "file_id long, contract_id long")
    return fields, catalog, contract


def replace(fields, path, data_type=None, drop=False, children_of=None):
    out = []
    for p, t in fields:
        if drop and (p == path or p[:len(path)] == path):
            continue
        out.append((p, data_type if p == path and data_type else t))
    return out


def diffs(spark, files):
    fields, catalog, contract = frames(spark, files)
    rows = nested_schema_diff(fields, catalog, contract).collect()
    return {(r.file_id, r.field, r.kind) for r in rows}


def test_nested_cases(spark):
    files = {
        1: list(reversed(CONTRACT)),
        2: replace(replace(CONTRACT, ["buyer", "address", "nation"], "bigint"), ["buyer", "address"],
                   "struct<nation:bigint>"),
        3: replace(CONTRACT, ["buyer", "address"], drop=True),
        4: CONTRACT + [(["items", "note"], "string")],
        5: replace(CONTRACT, ["tags"], "array<int>"),
        6: replace(CONTRACT, ["attrs"], "map<string,int>"),
        7: [(p, t) for p, t in CONTRACT if p[0] != "buyer"] + [(["buyer"], "string")],
        8: [(["ID"] if p == ["id"] else p, t) for p, t in CONTRACT],
    }
    got = diffs(spark, files)
    assert got == {
        (2, "buyer.address.nation", "type"),
        (3, "buyer.address", "missing"),
        (4, "items.note", "extra"),
        (5, "tags", "type"),
        (6, "attrs", "type"),
        (7, "buyer", "type"),
        (8, "id", "missing"), (8, "ID", "extra"),
    }


def test_top_level_diff_is_case_sensitive_and_exact(spark):
    files = {1: [(["ID"] if p == ["id"] else p, "int" if p == ["id"] else t) for p, t in CONTRACT if len(p) == 1]}
    fields, catalog, contract = frames(spark, files)
    got = {(r.column, r.kind, r.expected, r.actual) for r in schema_diff(fields, catalog, contract).collect()}
    assert got == {("id", "missing", "bigint", None), ("ID", "extra", None, "int")}


names = st.text(alphabet="abcdeXY._", min_size=1, max_size=4)
types = st.sampled_from(["string", "bigint", "int", "double", "date", "array<string>"])
schemas = st.dictionaries(names, types, min_size=1, max_size=6)


@settings(max_examples=15, deadline=None)
@given(schema=schemas, other=schemas)
def test_properties(spark, schema, other):
    flat = [([n], t) for n, t in schema.items()]
    contract = spark.createDataFrame([(1, p, t) for p, t in flat], "contract_id long, path array<string>, data_type string")

    def run(file_fields):
        f = spark.createDataFrame([(1, p, t) for p, t in file_fields] or [(9, ["z"], "int")],
                                  "file_id long, path array<string>, data_type string")
        cat = spark.createDataFrame([(1, 1)], "file_id long, contract_id long")
        return {(r.field, r.kind) for r in nested_schema_diff(f, cat, contract).collect()}

    # a schema compared with itself, in any order, has no differences
    assert run(list(reversed(flat))) == set()
    # swapping the sides swaps missing and extra
    other_flat = [([n], t) for n, t in other.items()]
    forward = run(other_flat)
    back_contract = spark.createDataFrame([(1, p, t) for p, t in other_flat], "contract_id long, path array<string>, data_type string")
    f = spark.createDataFrame([(1, p, t) for p, t in flat], "file_id long, path array<string>, data_type string")
    cat = spark.createDataFrame([(1, 1)], "file_id long, contract_id long")
    backward = {(r.field, r.kind) for r in nested_schema_diff(f, cat, back_contract).collect()}
    swap = {"missing": "extra", "extra": "missing", "type": "type"}
    assert {(n, swap[k]) for n, k in forward} == backward
    # one retyped field gives exactly one difference
    name, t = flat[0]
    mutated = [(name, "boolean")] + flat[1:]
    assert run(mutated) == {(name[0], "type")}


