"""Tests for product attributes, file exchange and the search index. Malformed inputs here are synthetic."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import chain, groupby

import pytest

from tests.models.base import read_ordered_log
from tests.shops import at
from tests.support import assert_rows, parametrize_jobs, read_records, rows
from tillflow.model.schema import TABLE_SCHEMAS
from tillflow.plans import catalogue, search
from tillflow.sources import exchange
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import open_shop

EDGE_CASE_STRINGS = [
    "",
    " ",
    ",",
    '"',
    '""',
    "'",
    "\\",
    "\\N",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "🧺",
    "e\u0301",
    "null",
    "a",
]


def test_extracts_attributes_only_from_single_valid_json_object(spark, make_shop):
    nested_json = '{"z": [1, "\\u00e9🧺", "\\\\uD83D\\\\uDE00"], "a": null}'
    detail = f'{{"a": 1, "A": " x\\n", "\\u0062": null, "a": true, "n": {10**40}, '
    detail += f'"box": {nested_json}, "s": "[\\\\uD83D\\\\uDE00]"}}'
    details = [
        detail,
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1, "b":',
        '[{"a": 1}]',
        "{}",
        "",
    ]
    result_df = catalogue.product_attributes(
        spark, make_shop(products=[{"detail": text} for text in details])
    )
    assert rows(result_df) == [
        (1, "A", " x\n"),
        (1, "a", "true"),
        (1, "b", None),
        (1, "box", '{"z":[1,"é🧺","\\\\uD83D\\\\uDE00"],"a":null}'),
        (1, "n", str(10**40)),
        (1, "s", "[\\uD83D\\uDE00]"),
    ]


def test_edge_case_strings_round_trip_through_csv_and_json(spark, make_shop):
    rng = random.Random(2)
    texts = [
        None,
        "long " * 100_000,
        *EDGE_CASE_STRINGS,
        *("".join(rng.choices(EDGE_CASE_STRINGS, k=4)) for _ in range(400)),
    ]
    input_dir = make_shop(
        products=[
            {"product_name": text or "", "description": text, "detail": text}
            for text in texts
        ]
    )
    expected = [
        (file_format, *vars(row).values())
        for file_format in ("csv", "json")
        for row in read_records(input_dir, "products")
    ]
    assert_rows(catalogue.catalogue_file_exchange(spark, input_dir), expected)


@pytest.mark.parametrize(
    ("file_format", "good", "bad"),
    [
        (
            "csv",
            "product_id,product_name,description,price,category_id,detail\n1,lamp,,2.50,3,",
            "2,hat,,cheap,3,",
        ),
        (
            "json",
            '{"product_id": 1, "product_name": "lamp"}',
            '{"product_id": 2, "product_na',
        ),
    ],
)
def test_splits_corrupt_records_from_valid_records(
    spark, tmp_path, file_format, good, bad
):
    (tmp_path / "products").write_text(f"{good}\n{bad}\n")
    valid_df, corrupt_df = exchange.split_corrupt_records(
        materialize(
            exchange.read_files(
                spark, str(tmp_path), TABLE_SCHEMAS["products"], file_format
            )
        )
    )
    assert rows(valid_df, "product_id", "product_name", "description") == [
        (1, "lamp", None)
    ]
    assert [
        text.strip() for [text] in rows(corrupt_df, exchange.CORRUPT_RECORD_COLUMN)
    ] == [bad]


def test_incremental_index_update_matches_full_rebuild(spark, crowded, tmp_path):
    initial_dir, updated_dir, merged_dir, rebuilt_dir = (
        str(tmp_path / name) for name in ("built", "updated", "merged", "rebuilt")
    )
    search.search_index_build(spark, crowded, initial_dir)
    search.search_index_update(spark, initial_dir, updated_dir)
    catalogue.merge_catalogue(spark, crowded, merged_dir)
    search.search_index_build(spark, merged_dir, rebuilt_dir)
    for table in ("postings", "term_counts", "indexed_products"):
        assert rows(open_shop(spark, updated_dir)[table]) == rows(
            open_shop(spark, rebuilt_dir)[table]
        )
    assert_rows(
        search.search_natural(spark, updated_dir),
        rows(search.search_natural(spark, merged_dir)),
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("+ĐIỆN -phone", [2]),
        ("điện-phone", [1, 2]),
        ("+điện +ab phone", [1, 2]),
        ("dien", [3]),
        ("-phone", []),
        ("+điện -điện", []),
    ],
)
def test_boolean_search_operators_apply_only_as_word_prefixes(
    spark, make_shop, text, found
):
    input_dir = make_shop(
        products=[
            {"product_name": name} for name in ("điện phone", "Điện thoại", "dien")
        ]
    )
    assert rows(search.search_boolean(spark, input_dir, text), "product_id") == [
        (product_id,) for product_id in found
    ]


def test_json_numbers_preserve_precision_at_every_nesting_level(spark, make_shop):
    numbers = [
        "9007199254740993.5",
        "0.12345678901234567890123",
        "-1234567890123456.78",
        "1e400",
        "1E-400",
        "12",
    ]
    nested_objects = [
        f'{{"z":{number},"a":["{number}","\\"",{number}]}}' for number in numbers
    ]
    details = [
        f'{{"1.5": {number}, "box": {nested_json}}}'
        for number, nested_json in zip(numbers, nested_objects, strict=True)
    ]
    result_df = catalogue.product_attributes(
        spark, make_shop(products=[{"detail": text} for text in details])
    )
    assert [value for *_, value in rows(result_df)] == list(
        chain(*zip(numbers, nested_objects, strict=True))
    )


@parametrize_jobs("catalogue_history")
def test_catalogue_history_matches_sequential_replay_by_timestamp(run):
    versions, current_products = defaultdict(list), {}

    def update_history(product_id: int, ts) -> None:
        history = versions[product_id]
        has_open_version = history and history[-1][1] is None
        if current_products.get(product_id) != (
            history[-1][2] if has_open_version else None
        ):
            if has_open_version:
                history[-1][1] = ts
            if product_id in current_products:
                history.append([ts, None, current_products[product_id]])

    for row in read_records(run.shop, "products"):
        current_products[row.product_id] = (
            row.product_name,
            row.description,
            row.price,
            row.category_id,
        )
        update_history(row.product_id, None)
    calls = read_ordered_log(
        run.shop, "db_calls", "put_product", "set_price", "delete_product"
    )
    for ts, calls_at_ts in groupby(
        (call for call in calls if call.product_id is not None), lambda call: call.ts
    ):
        for call in (calls_at_ts := list(calls_at_ts)):
            product_id, product_args = call.product_id, call.product_args or {}
            name = product_args.get("product_name")
            description = product_args.get("description")
            has_valid_price = call.amount is not None and 0 <= call.amount < 10**8
            if call.op == "delete_product":
                current_products.pop(product_id, None)
            elif (
                call.op == "set_price"
                and has_valid_price
                and product_id in current_products
            ):
                current_products[product_id] = (
                    *current_products[product_id][:2],
                    call.amount,
                    current_products[product_id][3],
                )
            elif (
                call.op == "put_product"
                and has_valid_price
                and None not in (name, call.category_id)
                and len(name) <= 255
            ):
                current_products[product_id] = (
                    name,
                    description,
                    call.amount,
                    call.category_id,
                )
        for call in calls_at_ts:
            update_history(call.product_id, ts)

    numbered_versions = (
        (product_id, *entry)
        for product_id, history in versions.items()
        for entry in enumerate(history, start=1)
    )
    assert_rows(
        run.result,
        [
            (product_id, version, start, end, *values)
            for product_id, version, (start, end, values) in numbered_versions
        ],
    )


def test_version_validity_is_start_inclusive_and_end_exclusive(spark, make_shop, out):
    calls = [
        {"op": "set_price", "product_id": 1, "amount": Decimal(7)},
        {"op": "delete_product", "product_id": 1},
    ]
    catalogue.catalogue_history(spark, make_shop(products=[{}], db_calls=calls), out)
    prices = [
        rows(catalogue.catalogue_as_of(spark, out, at(seconds)), "price")
        for seconds in (0, 1, 2)
    ]
    assert prices == [[(10,)], [(7,)], []]
