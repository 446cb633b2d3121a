from __future__ import annotations

import pytest
from birthroll.schemas import FIRST_NAMES
from birthroll.session import local_table
from birthroll.sources.delimited import copy_delimited
from tests.support import assert_same_rows

TEXTS = [None, "", " ", "NULL", '"', "é", "a\tb", "a\r\nb"]
TEXTS += ["\\", "\\\\t", "\\t", "\\134", "\\N"]


@pytest.mark.parametrize("null_token", ["", "NULL"])
def test_round_trip_preserves_text_unless_it_equals_null_token(
    spark, tmp_path, null_token
):
    names = local_table(spark, enumerate(TEXTS), FIRST_NAMES)
    copied = copy_delimited(names, f"{tmp_path}/out", null_token).drop("record_text")
    assert_same_rows(
        copied, enumerate(None if text == null_token else text for text in TEXTS)
    )


def test_round_trip_is_lossless_with_backslash_null_token(spark, tmp_path):
    names = local_table(spark, enumerate(TEXTS), FIRST_NAMES)
    assert_same_rows(
        copy_delimited(names, f"{tmp_path}/out", "\\N").drop("record_text"), names
    )
