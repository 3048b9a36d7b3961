"""Test the secret scan against reference regexes and the tokenizer library. All credentials here are fake."""

import hashlib
import random
import string
import uuid

import pandas as pd
import pytest

from factorloom.llm import jobs
from factorloom.llm.bpe import RankVocabulary
from tests.llm import brute_force
from tests.llm.made_up import create_documents_df

FAKE_API_KEY = "q7Zr2XkP9vLw4NcB8tYh3JdF"
NON_SECRETS = [
    hashlib.sha1(b"").hexdigest().upper(),
    f"0x{hashlib.sha256(b'').hexdigest().upper()}",
    f"example.com/orders/{uuid.uuid5(uuid.NAMESPACE_DNS, 'example.com')}/items",
    "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    f"sha384-{FAKE_API_KEY}== SHA-256: {FAKE_API_KEY} data:image/png;base64,{FAKE_API_KEY}",
    "AbstractSingletonProxyFactoryBean XMLHttpRequestUploadTarget getElementsByTagNameNS MAX_RETRY_COUNT_PER_HOST_V2",
    "usr/lib/x86_64-linux-gnu/libssl 2004-01-31T12_00_00-0500 31415926535897932384626433 DE00123456781234567890",
    "Wymysiöeryś schachpfcherchcheinzupf najnieprawdopodobniejszy " + "-" * 40,
]


def test_secret_report_matches_reference_regexes(spark, sample_dir):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    rows = jobs.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_known_secrets(texts[row.doc_id])
        )
        expected_counts = [
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert row[1:] == (
            *expected_counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
            0,
        )
