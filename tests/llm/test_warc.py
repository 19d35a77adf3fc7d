import gzip
import hashlib
import heapq
import random
import zlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from furrow.llm.jobs import archive_pages
from furrow.llm.loser_tree import merge_runs
from furrow.llm.tables import SCHEMAS
from tests.llm.corpus import slow_test_settings
from tests.support.tables import at

PAGES_SCHEMA = SCHEMAS["pages"]
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def reference_records(pages):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    first_id_by_payload = {}
    for page_id, payload in sorted(pair for pair in payloads if pair[0] is not None):
        first_id_by_payload.setdefault(payload, page_id)
    for page_id, payload in payloads:
        is_revisit = (
            len(payload) >= 100
            and page_id is not None
            and first_id_by_payload[payload] < page_id
        )
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


@slow_test_settings
@given(
    st.lists(
        st.lists(st.integers(0, 9) | st.integers(0, 9).map(float)).map(sorted),
        max_size=12,
    )
)
def test_loser_tree_merge_is_stable(runs):
    assert list(map(repr, merge_runs(runs))) == list(map(repr, heapq.merge(*runs)))
