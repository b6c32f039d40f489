"""Masked packets: prefixes survive exactly, groups stay the same, and the secret stays out of sight."""

from __future__ import annotations

import ipaddress
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from netpulse.plans import masking
from netpulse.sources.tables import read_table

SECRET = "made up for the test"


def common_bits(a, b):
    return 32 - (int(ipaddress.IPv4Address(a)) ^ int(ipaddress.IPv4Address(b))).bit_length()


def masks(spark, values, secret=SECRET):
    rows = spark.createDataFrame([(v, None, v, None) for v in values], "src_ip string, dst_ip string, dns_query string, http_host string")
    out = masking.mask_packets(rows, secret).collect()
    assert all(r.dst_ip is None and r.http_host is None for r in out)
    return [r.src_ip for r in out], [r.dns_query for r in out]


def test_shared_prefixes_keep_their_length(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(32) for _ in range(12)]
    values += [v ^ rng.getrandbits(bits) for v in values for bits in (1, 4, 9, 17, 25, 31)] + [0, 2 ** 32 - 1]
    quads = [str(ipaddress.IPv4Address(v)) for v in dict.fromkeys(values)]
    masked, _ = masks(spark, quads)
    for i, a in enumerate(quads):
        assert a != masked[i] or common_bits(a, masked[i]) == 32
        for j in range(i):
            assert common_bits(a, quads[j]) == common_bits(masked[i], masked[j])
    assert sum(a == b for a, b in zip(quads, masked)) < 2


def test_other_text_is_opaque(spark):
    odd = ["010.0.0.1", "256.1.1.1", "1.2.3", "fe80::1", "", " 10.0.0.1", "10.0.0.1\n", "HOST", "host"]
    addresses, names = masks(spark, odd)
    for masked in (addresses, names):
        assert len(set(masked)) == len(odd) and all(len(m) == masking.PSEUDONYM_DIGITS for m in masked)
    assert not set(addresses) & set(names)


def test_secrets_decide_the_masks(spark):
    values = ["10.20.0.1", "not an address"]
    assert masks(spark, values) == masks(spark, values)
    for a, b in zip(masks(spark, values), masks(spark, values, "another made-up secret")):
        assert not set(a) & set(b)
    with pytest.raises(ValueError):
        masks(spark, values, "")


def test_groups_stay_the_same_and_the_table_is_partitioned(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        packets, masked = read_table(spark, tables, "raw_packets"), masking.mask_packets_job(spark, tables, SECRET)
        assert masked.dtypes == packets.dtypes
        for keys in (["src_ip"], ["dst_ip", "service"], ["dns_query"], ["http_host"], ["src_ip", "dst_ip", "packet_date"]):
            def sizes(df):
                groups = df.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("length").alias("bytes"))
                return sorted(map(tuple, groups.select("n", "bytes").collect()), key=str)
            assert sizes(packets) == sizes(masked)
        rest = [c for c in packets.columns if c not in ("src_ip", "dst_ip", "dns_query", "http_host")]
        assert packets.select(*rest).exceptAll(masked.select(*rest)).isEmpty()
        folder = Path(masked.inputFiles()[0].removeprefix("file://")).parent
        assert folder.name.startswith("packet_date=")


def test_plan_shows_no_secret_and_starts_no_python(spark):
    packets = spark.createDataFrame([("10.0.0.1", "b", "c", "d")], "src_ip string, dst_ip string, dns_query string, http_host string")
    out = masking.mask_packets(packets, SECRET)
    out.collect()
    plan = out._jdf.queryExecution().toString()
    key = spark.range(1).select(F.hex(masking.key_column(spark, SECRET))).first()[0]
    assert SECRET not in plan and key.lower() not in plan.lower().replace(" ", "")
    assert "Python" not in plan and "Arrow" not in plan
