"""Transfer parsing against a direct Python model on random messages.

The messages are made up for the test: random key spellings (snake_case,
camelCase, runs of underscores, trailing underscores) and random value kinds.
"""

import json
import random

from weir.functions.transfers import camel_name, parse_transfers

FIELDS = {"srcHostname": "src_hostname", "dstHostname": "dst_hostname", "jobState": "job_state",
          "tErrorMessage": "t_error_message", "fileMetadata": "file_metadata"}


def _spell(rnd, camel):
    snake = FIELDS.get(camel, camel)
    return rnd.choice([camel, snake, snake.replace("_", "__"), snake + "_", snake.replace("_", "_", 1)])


def _value(rnd):
    return rnd.choice(["host-" + str(rnd.randint(0, 9)), 42, 2.5, None, {"x": 1}, "FAILED", [1]])


def _message(rnd):
    data = {}
    for camel in ("srcHostname", "dstHostname", "jobState", "tErrorMessage"):
        if rnd.random() < 0.9:
            host = camel.endswith("Hostname") and rnd.random() < 0.8
            data[_spell(rnd, camel)] = "host-" + str(rnd.randint(0, 9)) if host else _value(rnd)
    if rnd.random() < 0.8:
        meta = {}
        if rnd.random() < 0.8:
            meta["filesize"] = rnd.choice([7, 123456789012, 1.5, "9", None])
        data[_spell(rnd, "fileMetadata")] = meta if rnd.random() < 0.9 else "oops"
    doc = {"data": data} if rnd.random() < 0.95 else [data]
    text = json.dumps(doc)
    return text if rnd.random() < 0.97 else text[: len(text) // 2]


def _model(text):
    """Expected (valid, src, dst, size, state, error) by reading the JSON directly."""
    try:
        doc = json.loads(text)
    except ValueError:
        return (False, None, None, None, None, None)

    def member(obj, name):
        if not isinstance(obj, dict):
            return None, False
        hits = [v for k, v in obj.items() if camel_name(k) == name]
        return (hits[0], True) if hits else (None, False)

    data, _ = member(doc, "data")
    src, _ = member(data, "srcHostname")
    dst, _ = member(data, "dstHostname")
    if not (isinstance(src, str) and isinstance(dst, str)):
        return (False, None, None, None, None, None)
    meta, _ = member(data, "fileMetadata")
    size, _ = member(meta, "filesize")
    size = size if isinstance(size, int) and not isinstance(size, bool) else 0
    state, _ = member(data, "jobState")
    error, _ = member(data, "tErrorMessage")
    return (True, src, dst, size, state if isinstance(state, str) else None, error if isinstance(error, str) else None)


def test_parse_matches_python_model(spark):
    rnd = random.Random(11)
    texts = [_message(rnd) for _ in range(600)]
    df = spark.createDataFrame([(i, 0, t.encode()) for i, t in enumerate(texts)], "offset long, partition int, value binary")
    got = {r.offset: (r.valid, r.src_hostname, r.dst_hostname, r.filesize, r.job_state, r.error_message)
           for r in parse_transfers(df).collect()}
    wrong = [(texts[i], got[i], _model(texts[i])) for i in range(len(texts)) if got[i] != _model(texts[i])]
    assert not wrong, wrong[:3]
    assert sum(1 for i in got if got[i][0]) > 100
