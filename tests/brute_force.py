"""Plain-Python statements of the archive rules, used to check the Spark jobs
line by line on small inputs. Slow and single-threaded by design."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

TEXT_NULLS = {"0", "0.000", "0,000", "N/A", "NULL", ""}
PLAIN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def plain(s):
    if s is None or not PLAIN.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def text_float(tok):
    if tok is None or tok in TEXT_NULLS:
        return None
    return plain(tok.replace(",", "."))


def text_int(tok):
    v = text_float(tok)
    if v is None or abs(v) >= 9.223372036854775e18:
        return 0
    return int(v)


def csv_float(cell):
    return None if cell is None else plain(cell.strip())


def csv_int(cell):
    v = csv_float(cell)
    if v is None or abs(v) >= 9.223372036854775e18:
        return 0
    return int(v)


def _date(y, m, d):
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def session_date(s):
    if s is None:
        return None
    s = s.strip()
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if m and (r := _date(int(m[3]), int(m[2]), int(m[1]))):
        return r
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", s)
    if m:
        yy = int(m[3])
        if r := _date(2000 + yy if yy <= 25 else 1900 + yy, int(m[2]), int(m[1])):
            return r
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s)
    if m and (r := _date(int(m[1]), int(m[2]), int(m[3]))):
        return r
    m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", s)
    if m and (r := _date(int(m[3]), int(m[2]), int(m[1]))):
        return r
    m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{2})", s)
    if m:
        yy = int(m[3])
        if r := _date(2000 + yy if yy <= 25 else 1900 + yy, int(m[2]), int(m[1])):
            return r
    found = month_first_datetime(s)
    return found and found.date()


def decode_line(raw: bytes) -> str:
    return raw.decode("utf-8", errors="ignore").strip()


def read_text_line(text: str, layout: str):
    """The quote of one decoded, stripped text line and None, or None and the reason."""
    if layout == "legacy":
        up = text.upper()
        if any(w in up for w in ("SEANCE", "GROUPE", "------", "<HR>")):
            return None, "filtered"
        m = re.match(r"\d{1,2}/\d{1,2}/(?:\d{4}|\d{2})", text)
        num = re.compile(r"\d+([.,]\d+)?")
    else:
        if text.startswith(("SEANCE", "------", "Erreur")) or "<HR>" in text.upper() or "GROUPE CODE" in text:
            return None, "filtered"
        if re.fullmatch(r"[- ]+", text):
            return None, "filtered"
        m = re.match(r"\d{1,2}/\d{1,2}/\d{2,4}", text)
        num = re.compile(r"\d+\.\d+|\d+,\d+|\d{1,6}")
    if not m:
        return None, "filtered"
    seance = session_date(m[0])
    if seance is None:
        return None, "date"
    tokens = text[len(m[0]):].split()
    if len(tokens) < 10:
        return None, "fields"
    idx = next((i for i in range(2, len(tokens)) if num.fullmatch(tokens[i])), None)
    if idx is None or len(tokens) - idx < 7 or (layout == "revised" and idx == 2):
        return None, "fields"
    row = (seance, tokens[0], tokens[1], " ".join(tokens[2:idx]), *text_measures(tokens[idx : idx + 7]))
    if layout == "revised" and all(p is None or p == 0 for p in row[4:8]):
        return None, "price"
    return row, None


def text_measures(tokens):
    return (*map(text_float, tokens[:4]), *map(text_int, tokens[4:6]), text_float(tokens[6]))


def recovered_name(text: str, layout: str):
    """The quote of a text line read from its right end, or None."""
    seance = session_date(re.match(r"\d{1,2}/\d{1,2}/" + (r"(?:\d{4}|\d{2})" if layout == "legacy" else r"\d{2,4}"), text)[0])
    tokens = re.sub(r"^\d{1,2}/\d{1,2}/" + (r"(?:\d{4}|\d{2})" if layout == "legacy" else r"\d{2,4}"), "", text).split()
    number = re.compile(r"\d+([.,]\d+)?")
    while tokens and not number.fullmatch(tokens[-1]):
        tokens.pop()
    if len(tokens) < 9 or not all(number.fullmatch(t) for t in tokens[-7:-3]):
        return None
    return (seance, tokens[0], tokens[1], " ".join(tokens[2:-7]), *text_measures(tokens[-7:]))


def routes(files):
    """The layout of every quote file."""
    out = {}
    for f in files:
        p = f["file_path"]
        if not (p.endswith(".txt") or p.endswith(".csv")):
            continue
        years = [int(y) for y in re.findall(r"20\d{2}", p.lower())]
        if years:
            year = max(years)
        else:
            m = re.search(r"(?<!\d)(\d{2})(?!\d)", p.rsplit("/", 1)[-1])
            year = (2000 + int(m[1]) if int(m[1]) <= 25 else 1900 + int(m[1])) if m else None
        out[p] = "csv" if p.lower().endswith(".csv") else ("revised" if year and 2018 <= year <= 2021 else "legacy")
    return out


HEADER_RULES = [
    ("SEANCE", ["seance", "date", "session"]),
    ("GROUPE", ["group", "grp"]),
    ("CODE", None),
    ("VALEUR", ["valeur", "lib", "societe", "company", "name"]),
    ("OUVERTURE", ["ouverture", "open"]),
    ("CLOTURE", ["cloture", "close", "fermeture"]),
    ("PLUS_BAS", ["plus_bas", "min", "low"]),
    ("PLUS_HAUT", ["plus_haut", "max", "high"]),
    ("QUANTITE_NEGOCIEE", ["quantite", "volume", "qty", "negociee"]),
    ("NB_TRANSACTION", ["nb_tran", "trans", "count"]),
    ("CAPITAUX", ["capitaux", "capital", "montant", "amount", "value"]),
]
UNIQUE = ["SEANCE", "OUVERTURE", "CLOTURE", "PLUS_BAS", "PLUS_HAUT", "CAPITAUX", "QUANTITE_NEGOCIEE", "NB_TRANSACTION"]


def header_target(field):
    c = field.replace("\xa0", " ").lower().strip()
    for target, parts in HEADER_RULES:
        if parts is None:
            if ("code" in c and ("val" in c or "isin" in c)) or c in ("code", "code_valeur", "symbol"):
                return target
        elif any(p in c for p in parts):
            return target
    return None


def _decode_csv_file(raw_lines):
    try:
        return [b.decode("utf-8") for b in raw_lines]
    except UnicodeDecodeError:
        return [b.decode("latin-1") for b in raw_lines]


def _csv_fields(text, sep):
    return next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True, strict=False)) if text else [""]


def read_csv_file(rows):
    """(line_no, quote, reason) of every line after the first of one CSV file."""
    rows = sorted(rows)
    texts = _decode_csv_file([r[1] for r in rows])
    header = texts[0].removeprefix("\ufeff").removesuffix("\r")
    sep = next((s for s in (";", ",", "\t") if len(_csv_fields(header, s)) > 1), None)
    targets = [header_target(h) for h in _csv_fields(header, sep)] if sep else []
    pos = {}
    for i, t in enumerate(targets):
        if t is not None:
            pos.setdefault(t, []).append(i)
    failed = sep is None or "SEANCE" not in pos or any(len(pos.get(t, [])) > 1 for t in UNIQUE)
    for (line_no, _), text in zip(rows[1:], texts[1:]):
        if failed:
            yield line_no, None, "file" if text.strip() else None
            continue
        cells = _csv_fields(text.removesuffix("\r"), sep)

        def cell(name):
            if name not in pos or pos[name][-1] >= len(cells):
                return None
            v = cells[pos[name][-1]]
            return None if v in ("", "NA", "N/A", "NULL", "NaN") else v

        seance = session_date(cell("SEANCE"))
        if len(cells) > len(targets) or seance is None:
            yield line_no, None, ("fields" if len(cells) > len(targets) else "date") if text.strip() else None
            continue
        floats = {n: csv_float(cell(n)) for n in ("OUVERTURE", "CLOTURE", "PLUS_BAS", "PLUS_HAUT", "CAPITAUX")}
        yield line_no, (
            seance, cell("GROUPE"), cell("CODE"), cell("VALEUR"), floats["OUVERTURE"], floats["CLOTURE"], floats["PLUS_BAS"],
            floats["PLUS_HAUT"], csv_int(cell("QUANTITE_NEGOCIEE")), csv_int(cell("NB_TRANSACTION")), floats["CAPITAUX"],
        ), None


def read_archive(files, lines):
    """(file_path, line_no, layout, raw, quote, reason) of every line of every quote file.

    Lines that do not look like a quote have neither a quote nor a reason.
    """
    layouts, csv_files = routes(files), {}
    for ln in lines:
        path, layout = ln["file_path"], layouts.get(ln["file_path"])
        if layout == "csv":
            csv_files.setdefault(path, []).append((ln["line_no"], ln["raw"]))
        elif layout:
            text = decode_line(ln["raw"])
            row, reason = read_text_line(text, layout) if text else (None, None)
            dated = re.match(r"\d{1,2}/\d{1,2}/\d{2}", text)
            yield path, ln["line_no"], layout, ln["raw"], row, reason if dated else None
    for path, rows in csv_files.items():
        raws = dict(rows)
        for line_no, row, reason in read_csv_file(rows):
            yield path, line_no, "csv", raws[line_no], row, reason


def month_first_datetime(s):
    """The loose merge's month-first rule, with an optional time of day."""
    if s is None:
        return None
    s = s.strip()
    t = r"(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
    for pat, order in [
        (r"(\d{1,2})/(\d{1,2})/(\d{4})" + t, "mdy"),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})" + t, "dmy"),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})" + t, "ymd"),
        (r"(\d{4})/(\d{1,2})/(\d{1,2})" + t, "ymd"),
        (r"(\d{4})(\d{2})(\d{2})" + t, "ymd"),
    ]:
        m = re.fullmatch(pat, s)
        if not m:
            continue
        parts = dict(zip(order, (int(m[1]), int(m[2]), int(m[3]))))
        hh, mm, ss = (int(m[i]) if m[i] else 0 for i in (4, 5, 6))
        if hh > 23 or mm > 59 or ss > 59:
            continue
        d = _date(parts["y"], parts["m"], parts["d"])
        if d is not None:
            return dt.datetime(d.year, d.month, d.day, hh, mm, ss)
    return None
