"""Tests for validation, reading, reloading and compaction of raw files.

The corrupt file contents are synthetic test data.
"""

import json

import pytest
from barolake.operators.listings import find_missing_ranges, reconcile_destinations
from barolake.operators.raw_files import validate_files, get_file_statuses
from tests.samples import at, files, weather
from tests.support import rows

CONTENTS_BY_STATUS = {
    "sound": [
        "[]",
        ' [ {"dt": -1} ]\n',
        '[{"dt": 1, "a": 1, "a": 2}]',
        '[{"x": [[]], "dt": 0}]',
    ],
    "malformed": [
        *(
            "",
            " ",
            '[{"dt": 1}',
            '[{"dt": 1}] x',
            '[{"dt": 1}]]',
            "[],[]",
            '[{"dt": 1},]',
        ),
        *(
            "[{'dt': 1}]",
            '[{"dt": 01}]',
            '[{"dt": 1, "a": NaN}]',
            '[{"dt": 1, "a": "\t"}]',
        ),
        *('[{"dt": 1, "a": "\\x"}]', '[{"dt": "1"}, {', '[{"dt": 1}]]}', "{", "tru"),
        *(
            '[{"dt":1}]],"x":[[1]',
            '[]]},"x":{"y":[',
            '1]},"envelope":{"y":[[]',
            "[]]}}",
        ),
    ],
    "not_array": ['{"dt": 1}', "null", "7", '"[]"'],
    "bad_record": [
        "[{}]",
        "[null]",
        "[1]",
        '[[{"dt": 1}]]',
        '[{"dt": 1.0}]',
        '[{"dt": "1"}]',
    ],
}


def test_validate_files_assigns_expected_status(spark):
    cases = [
        (status, text) for status, texts in CONTENTS_BY_STATUS.items() for text in texts
    ]
    files_df = files(
        spark, {f"raw/a/b/{n}.json": text for n, (_, text) in enumerate(cases)}
    )
    assert rows(validate_files(files_df), "status", "content") == sorted(cases)


def test_records_are_counted_only_for_valid_files(spark):
    records = [{"dt": 1}, {"dt": 1}, {"dt": 2}]
    files_df = files(spark, {"raw/a/b/c.json": records, "raw/a/b/.json": records})
    assert rows(get_file_statuses(validate_files(files_df))) == [
        ("raw/a/b/.json", "ignored", None, None),
        ("raw/a/b/c.json", "sound", 3, 2),
    ]
