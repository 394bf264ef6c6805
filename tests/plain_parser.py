"""A plain-Python reading of the delivered-file rules, used to check the
Spark parser line by line."""

from __future__ import annotations

import datetime as dt
import decimal
import re


def split(line: str, sep: str):
    """Character-by-character split; returns (fields, quoted flags) or None
    when a quote is unbalanced."""
    fields, flags, i, n = [], [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            j += 1
            if j < n and line[j] != sep:
                return None
            fields.append("".join(buf))
            flags.append(True)
            i = j
        else:
            j = line.find(sep, i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            flags.append(False)
            i = j
        if i >= n:
            return fields, flags
        i += 1  # skip the separator
        if i == n:
            fields.append("")
            flags.append(False)
            return fields, flags


def convert(value, spark_type):
    if value is None:
        return None, True
    t = spark_type
    if t in ("bigint", "int"):
        if not re.fullmatch(r"-?[0-9]+", value):
            return None, False
        v = int(value)
        lim = 2**63 if t == "bigint" else 2**31
        return (v, True) if -lim <= v < lim else (None, False)
    if t.startswith("decimal"):
        p, s = map(int, re.findall(r"\d+", t))
        if not re.fullmatch(rf"-?[0-9]+(\.[0-9]{{1,{s}}})?", value):
            return None, False
        d = decimal.Decimal(value)
        if abs(d) >= decimal.Decimal(10) ** (p - s):
            return None, False
        return d.quantize(decimal.Decimal(1).scaleb(-s)), True
    if t == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value):
            return None, False
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    return value, True


def parse(rows, pattern, columns, required, sep=";", null_token="\\N", quoted_empty_text=True, skip_blank=True):
    out = {}
    rx = re.compile("^" + re.escape(pattern).replace(r"\*", ".*") + "$")
    for file_name, line_no, line in rows:
        if not rx.match(file_name) or line_no <= 1:
            continue
        body = line[:-1] if line.endswith("\r") else line
        if skip_blank and body.strip() == "":
            continue
        sp = split(body, sep)
        if sp is None or len(sp[0]) != len(columns):
            continue
        vals, ok = [], True
        for (name, t), f, q in zip(columns, *sp):
            if q:
                v = f if (f != "" or (t == "string" and quoted_empty_text)) else None
            else:
                v = None if (f == "" or (null_token is not None and f == null_token)) else f
            if v is None and name in required:
                ok = False
            cv, good = convert(v, t)
            ok = ok and good
            vals.append(cv)
        if ok:
            out[(file_name, line_no)] = tuple(vals)
    return out
