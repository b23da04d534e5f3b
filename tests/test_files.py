"""Readers of raw JSON and JSON Lines inputs, over small files written by the test."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from chainyard.sources import files


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_master_data_readers(spark):
    # Invented master data for the test.
    folder = tempfile.mkdtemp(prefix="raw-")
    suppliers = _write(folder, "suppliers.json", json.dumps([{"id": "SUP-1", "name": "A"}, {"id": "SUP-2", "name": "B"}]))
    inventory = _write(folder, "inventory.json", json.dumps({"P-1": {"qty_on_hand": 3, "reorder_point": 1}, "D-1": {"safety_stock": 2}}))
    routes = _write(folder, "routes.json", json.dumps({"inbound": [{"route_id": "IN-1", "direction": "IN"}]}))
    s = files.read_json_array(spark, suppliers, T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]))
    assert sorted(r.id for r in s.collect()) == ["SUP-1", "SUP-2"]
    inv_schema = T.StructType([T.StructField(n, T.IntegerType()) for n in ("qty_on_hand", "reorder_point", "safety_stock")])
    inv = {r.item_id: r for r in files.read_keyed_json(spark, inventory, "item_id", inv_schema).collect()}
    assert inv["P-1"].reorder_point == 1 and inv["D-1"].safety_stock == 2 and inv["D-1"].qty_on_hand is None
    route_schema = T.StructType([T.StructField("route_id", T.StringType()), T.StructField("direction", T.StringType())])
    r = files.read_route_lists(spark, routes, route_schema).collect()
    assert [(x.list_name, x.route_id) for x in r] == [("inbound", "IN-1")]


def test_feed_files_keep_line_order(spark):
    # Invented feed files for the test, with a blank line and a padded line.
    folder = tempfile.mkdtemp(prefix="feed-")
    _write(folder, "2024-01-02.jsonl", "\n".join(["a", "", "  c  ", "d"]) + "\n")
    _write(folder, "2024-01-01.jsonl", "x\ny\n")
    _write(folder, "notes.txt", "ignored\n")
    rows = files.read_feed_files(spark, folder).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        by_file.setdefault(r.file_name, []).append(r.line)
    assert by_file == {"2024-01-01.jsonl": ["x", "y"], "2024-01-02.jsonl": ["a", "", "  c  ", "d"]}
