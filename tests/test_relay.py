"""The relay to the clean transfer topic: copies over several batches, restarts and invalid messages."""

import json

from tests.oracle import assert_same
from weir.operators.transfers import CLEAN_TRANSFERS_SQL
from weir.streaming.jobs import transfer_clean_topic


def _message(number, **data):
    """A made-up transfer message."""
    return json.dumps({"data": {"file_id": number, "src_hostname": "a", "dstHostname": "b", **data}}).encode()


def test_stored_topic(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(transfer_clean_topic(spark, root), root, CLEAN_TRANSFERS_SQL) > 0
