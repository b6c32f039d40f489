"""A plain-Python frame dissector used as the brute-force expectation in tests.

Written independently of the library, one frame at a time, straight from the
layer rules; it is slow and only meant for small test inputs.
"""

from __future__ import annotations

import re
import struct
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def split(path: str, content: bytes):
    """Yield (file, frame_no, ts, orig_len, link_type, data) for complete records."""
    if content is None or len(content) < 24:
        return
    head = content[:4]
    if head in (b"\xd4\xc3\xb2\xa1", b"\x4d\x3c\xb2\xa1"):
        e = "<"
    elif head in (b"\xa1\xb2\xc3\xd4", b"\xa1\xb2\x3c\x4d"):
        e = ">"
    else:
        return
    nanos = head in (b"\x4d\x3c\xb2\xa1", b"\xa1\xb2\x3c\x4d")
    link = struct.unpack(e + "I", content[20:24])[0]
    pos, no = 24, 0
    while len(content) - pos >= 16:
        sec, frac, incl, orig = struct.unpack(e + "IIII", content[pos:pos + 16])
        if len(content) - pos - 16 < incl:
            break
        no += 1
        micros = frac // 1000 if nanos else frac
        yield path, no, EPOCH + timedelta(seconds=sec, microseconds=micros), orig, link, content[pos + 16:pos + 16 + incl]
        pos += 16 + incl


def _u16(b, i):
    return struct.unpack(">H", b[i:i + 2])[0] if i + 2 <= len(b) else None


def layers(data: bytes, link: int) -> dict:
    """Decode one frame; returns a dict of header facts and wire fields."""
    out = {"decodable": True}
    n = len(data)
    if link == 1:
        if n < 14:
            out["decodable"] = False
            return out
        off = 12
        etype = _u16(data, off)
        while etype == 0x8100:
            off += 4
            etype = _u16(data, off)
            if etype is None:
                out["decodable"] = False
                return out
        net = off + 2
    elif link == 113:
        if n < 16:
            out["decodable"] = False
            return out
        etype, net = _u16(data, 14), 16
    else:
        return out
    l4 = proto = None
    if etype == 0x0800:
        if n < net + 20 or data[net] >> 4 != 4:
            out["decodable"] = False
            return out
        ihl = (data[net] & 15) * 4
        out["src_ip"] = ".".join(str(x) for x in data[net + 12:net + 16])
        out["dst_ip"] = ".".join(str(x) for x in data[net + 16:net + 20])
        out["protocol"] = str(data[net + 9])
        out["ttl"] = data[net + 8]
        if ihl < 20:
            out["decodable"] = False
            return out
        if _u16(data, net + 6) & 0x1FFF == 0:
            proto, l4 = data[net + 9], net + ihl
    elif etype == 0x86DD:
        if n < net + 40:
            out["decodable"] = False
            return out
        proto, l4 = data[net + 6], net + 40
    if proto == 6:
        if n < l4 + 14:
            out["decodable"] = False
            return out
        out["src_port"], out["dst_port"] = _u16(data, l4), _u16(data, l4 + 2)
        out["tcp_flags"] = "0x%03x" % (_u16(data, l4 + 12) & 0xFFF)
        out["transport"] = "TCP"
        out["payload"] = l4 + (data[l4 + 12] >> 4) * 4
    elif proto == 17:
        if n < l4 + 4:
            out["decodable"] = False
            return out
        out["src_port"], out["dst_port"] = _u16(data, l4), _u16(data, l4 + 2)
        out["transport"] = "UDP"
        out["payload"] = l4 + 8
    return out


def dns_name(data: bytes, info: dict):
    if info.get("transport") not in ("TCP", "UDP") or 53 not in (info.get("src_port"), info.get("dst_port")):
        return None
    msg = info["payload"] + (2 if info["transport"] == "TCP" else 0)
    if len(data) < msg + 12 or _u16(data, msg + 4) < 1:
        return None
    p, labels = msg + 12, []
    for _ in range(128):
        if p >= len(data):
            return None
        ln = data[p]
        if ln == 0:
            return b".".join(labels).decode("utf-8", "replace")
        if ln > 63 or p + 1 + ln > len(data):
            return None
        labels.append(data[p + 1:p + 1 + ln])
        p += 1 + ln
    return None


REQUEST = re.compile(r"([A-Z]+) [^ \r\n]+ HTTP/[0-9]\.[0-9]")


def http(data: bytes, info: dict):
    if info.get("transport") != "TCP":
        return None, None
    text = data[info["payload"]:].decode("iso-8859-1")
    lines = text.split("\n")
    first = lines[0][:-1] if lines[0].endswith("\r") else lines[0]
    m = REQUEST.fullmatch(first)
    if not m:
        return None, None
    host = None
    for line in lines[1:]:
        body = line[:-1] if line.endswith("\r") else line
        if body == "":
            break
        if body[:5].lower() == "host:":
            host = body[5:].strip(" \t") or None
            break
    return host, m.group(1)


def sni(data: bytes, info: dict, orig_len: int):
    if info.get("transport") != "TCP":
        return None
    p = data[info["payload"]:]
    if len(p) < 44 or p[0] != 0x16 or p[5] != 1:
        return None
    if _u16(p, 3) + 5 > orig_len - info["payload"]:
        return None
    try:
        i = 44 + p[43]
        i += 2 + _u16(p, i)
        i += 1 + p[i]
        end = i + 2 + _u16(p, i)
        i += 2
    except (IndexError, TypeError):
        return None
    while i + 4 <= min(end, len(p)):
        etype, elen = _u16(p, i), _u16(p, i + 2)
        if etype == 0:
            if i + 9 > len(p) or p[i + 6] != 0:
                return None
            nlen = _u16(p, i + 7)
            if i + 9 + nlen > len(p):
                return None
            return p[i + 9:i + 9 + nlen].decode("ascii", "replace")
        i += 4 + elen
    return None
