"""The audit names exactly the records that a comparison of all records finds. The damage is made up."""

import random

from pyspark.sql import functions as F

from mortwx.llm.fixity import audit, record_digests, split_records, warc_record


def file_of(spark, bodies):
    rows = spark.createDataFrame([(str(k), body) for k, body in bodies], "id string, body string")
    made = rows.select("id", warc_record(F.col("id"), F.concat(F.lit("http://x.test/"), F.col("id")), F.col("body").cast("binary")).alias("r"))
    return [bytes(r.r) for r in sorted(made.collect(), key=lambda r: int(r.id))]


def test_damaged_replica(spark, prose):
    rng = random.Random(8)
    sound = file_of(spark, [(k, prose(k, rng.randrange(0, 3000))) for k in range(120)])
    files, copies = {}, {}
    for f in range(4):
        files[f"w{f}.warc"] = b"".join(sound[f * 30 : f * 30 + 30])
        own = list(sound[f * 30 : f * 30 + 30])
        if f == 1:
            own[7] = own[7][:-9] + b"#" + own[7][-8:]
        if f == 2:
            del own[12]
            own[20] = own[20][:200]
        copies[f"w{f}.warc"] = b"".join(own)
    files["only.warc"] = sound[0]
    frames = [spark.createDataFrame([(f"/{side}/{n}", bytearray(c), 1) for n, c in some.items()], "path string, content binary, length int") for side, some in (("a", files), ("b", copies))]
    found = {(r.file, r.record_id, r.state) for r in audit(*map(record_digests, frames)).collect()}
    named = lambda k: f"<urn:{k}>"
    assert {("w1.warc", named(37), "changed"), ("w2.warc", named(72), "missing"), ("only.warc", named(0), "missing")} <= found
    assert {f[:2] for f in found} <= {("w1.warc", named(37)), ("w2.warc", named(72)), ("w2.warc", named(81)), ("w2.warc", ""), ("only.warc", named(0))}
    assert audit(record_digests(frames[0]), record_digests(frames[0])).collect() == []
    assert audit(*(record_digests(f.limit(0)) for f in frames)).collect() == []


def test_every_byte_belongs_to_a_record():
    for data in (b"", b"junk", b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort", b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\nWARC/1.1\r\n\r\nxx\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"):
        parts = list(split_records(memoryview(data)))
        assert sum(n for _, _, n in parts) == len(data) and [a for _, a, _ in parts] == [sum(p[2] for p in parts[:k]) for k in range(len(parts))]
