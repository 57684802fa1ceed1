"""Plain-Python versions of the job rules, row by row, used as test oracles.

They read the same Parquet tables with pandas and apply each rule with the
``json`` and ``re`` modules, so the Spark jobs are checked against an
independent, obviously-sequential implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

FILM_ANY = ["Director", "Directed by"]
ALT = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
    "Hepburn", "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional",
    "Yiddish",
]
# For each field, the keys it may come from: of those a record has, the first one counts.
FIELD_SOURCES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
}
MERGED_KEYS = {key for keys in FIELD_SOURCES.values() for key in keys}

MONEY = re.compile(
    r"\$\s*(?:(?P<number>[0-9]+\.?[0-9]*)\s*(?P<unit>[mb])illi?on"
    r"|(?P<grouped>[0-9]{1,3}(?:[,.][0-9]{3})+)(?!\s[mb]illion))",
    re.IGNORECASE,
)
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
D1 = MONTH + r"\s[123][0-9],\s[0-9]{4}"
D2 = r"[0-9]{4}.[01][0-9].[123][0-9]"
D3 = MONTH + r"\s[0-9]{4}"
D4 = r"[0-9]{4}"
DURATION = r"([0-9]+)\s*ho?u?r?s?\s*([0-9]*)|([0-9]+)\s*m"


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def none_if_nan(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


# --- records -----------------------------------------------------------------

def dump(data_dir):
    w = load(data_dir, "wiki_records").sort_values("record_no")
    return [(int(r), json.loads(b)) for r, b in zip(w.record_no, w.body)]


def is_film(m):
    return any(k in m for k in FILM_ANY) and "imdb_link" in m and "No. of episodes" not in m


def fields(m):
    """The record with every synonym key merged into its field."""
    merged = {field: [m[key] for key in keys if key in m] for field, keys in FIELD_SOURCES.items()}
    return {k: v for k, v in m.items() if k not in MERGED_KEYS} | {f: found[0] for f, found in merged.items() if found}


def normalized(m):
    """``fields`` with the alternate titles gathered under one key."""
    titles = {k: m[k] for k in ALT if k in m}
    return fields({k: v for k, v in m.items() if k not in titles} | ({"alt_titles": titles} if titles else {}))


def imdb_id(m):
    link = m.get("imdb_link")
    if not isinstance(link, str):
        return None
    found = re.search(r"tt[0-9]{7}", link)
    return found.group(0) if found else None


def kept(data_dir):
    """Deduplicated, normalized film records: [(record_no, imdb_id, rec)] in dump order."""
    seen, out = set(), []
    for no, m in dump(data_dir):
        if not is_film(m):
            continue
        i = imdb_id(m)
        if i in seen:
            continue
        seen.add(i)
        out.append((no, i, normalized(m)))
    return out


def join_text(v):
    if isinstance(v, list):
        return " ".join(str(x) for x in v)
    return v if isinstance(v, str) else None


# --- parsers -------------------------------------------------------------------

def money_text(text, citations=False):
    text = re.sub(r"\$.*[-—–](?![a-z])", "$", text)
    return re.sub(r"\[[0-9]+\]\s*", "", text) if citations else text


def money(text, citations=False):
    found = MONEY.search(money_text(text or "", citations))
    if found is None:
        return None
    if found["unit"]:
        return float(found["number"]) * {"m": 1e6, "b": 1e9}[found["unit"].lower()]
    whole = found["grouped"].replace(",", "")
    return float(whole) if whole.count(".") <= 1 else None


def money_unparsed(text, citations=False):
    text = money_text(text, citations)
    return None if MONEY.search(text) else text


MONTHS = {m: i for i, m in enumerate(MONTH[3:-1].split("|"), start=1)}


def date(text):
    if text is None:
        return None
    found = re.search(f"{D1}|{D2}|{D3}|{D4}", text)
    if not found:
        return None
    tok = found.group(0)
    try:
        if re.fullmatch(D1, tok):
            name, day, year = re.fullmatch(r"(\w+)\s([0-9]{2}),\s([0-9]{4})", tok).groups()
            return dt.date(int(year), MONTHS[name], int(day))
        if re.fullmatch(D2, tok):
            return dt.date(int(tok[0:4]), int(tok[5:7]), int(tok[8:10]))
        if re.fullmatch(D3, tok):
            name, year = re.fullmatch(r"(\w+)\s([0-9]{4})", tok).groups()
            return dt.date(int(year), MONTHS[name], 1)
        return dt.date(int(tok), 1, 1)
    except ValueError:
        return None


def duration(text):
    found = re.search(DURATION, text or "")
    if not found:
        return 0.0
    h, m, n = (float(g) if g else 0.0 for g in found.groups())
    return n if n != 0 else h * 60 + m


def string_array(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [x if isinstance(x, str) else json.dumps(x) for x in v]
    return [v if isinstance(v, str) else json.dumps(v)]


def clean_wiki(data_dir):
    rows = []
    for no, i, m in kept(data_dir):
        def text(k):
            v = m.get(k)
            return v if isinstance(v, str) else None

        rt = m.get("Running time")
        rows.append({
            "record_no": no, "imdb_id": i, "url": text("url"), "title": text("title"),
            "imdb_link": text("imdb_link"), "director": string_array(m.get("Director")),
            "box_office": money(join_text(m.get("Box office"))),
            "budget": money(join_text(m.get("Budget")), citations=True),
            "release_date": date(join_text(m.get("Release date"))),
            "running_time": None if rt is None else duration(join_text(rt)),
            "rec": m,
        })
    return rows


# --- catalog -------------------------------------------------------------------

INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DECIMAL = re.compile(r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$")


def as_int(s):
    return int(s) if isinstance(s, str) and INTEGER.match(s) else None


def as_float(s):
    return float(s) if isinstance(s, str) and DECIMAL.match(s) else None


def as_date(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def catalog_rows(data_dir):
    c = load(data_dir, "movie_catalog")
    return [{k: none_if_nan(v) for k, v in r.items()} for r in c.to_dict("records")]


def reject_reason(r):
    if as_int(r["id"]) is None:
        return "id"
    if as_int(r["budget"]) is None:
        return "budget"
    if as_float(r["popularity"]) is None:
        return "popularity"
    if r["release_date"] is not None and as_date(r["release_date"]) is None:
        return "release_date"
    return None


def clean_catalog(data_dir):
    clean, quarantine = [], []
    for r in catalog_rows(data_dir):
        if r["adult"] != "False":
            continue
        why = reject_reason(r)
        if why:
            quarantine.append((r["id"], r["imdb_id"], r["title"], why))
            continue
        out = {k: v for k, v in r.items() if k != "adult"}
        out.update(
            id=as_int(r["id"]), budget=as_int(r["budget"]), popularity=as_float(r["popularity"]),
            release_date=as_date(r["release_date"]), video=r["video"] == "True",
            revenue=as_float(r["revenue"]), runtime=as_float(r["runtime"]),
            vote_average=as_float(r["vote_average"]), vote_count=as_float(r["vote_count"]),
        )
        clean.append(out)
    return clean, quarantine


# --- join and movies -------------------------------------------------------------

def pairs(data_dir):
    wiki = clean_wiki(data_dir)
    cat, _ = clean_catalog(data_dir)
    by_id = {}
    for c in cat:
        by_id.setdefault(c["imdb_id"], []).append(c)
    out = []
    for w in wiki:
        for c in by_id.get(w["imdb_id"], []):
            out.append((w, c))
    return out


def zero_fallback(p, f):
    if p is None:
        return None
    return f if p == 0 else float(p)


def false_match(w, c):
    a, b = w["release_date"], c["release_date"]
    return a is not None and b is not None and a > dt.date(1996, 1, 1) and b < dt.date(1965, 1, 1)


def movies(data_dir):
    out = []
    lists = {"country": "Country", "distributor": "Distributor", "producers": "Producer(s)",
             "director": "Director", "starring": "Starring", "cinematography": "Cinematography",
             "editors": "Editor(s)", "writers": "Writer(s)", "composers": "Composer(s)", "based_on": "Based on"}
    for w, c in pairs(data_dir):
        if false_match(w, c):
            continue
        row = {
            "imdb_id": w["imdb_id"], "kaggle_id": c["id"], "title": c["title"],
            "original_title": c["original_title"], "tagline": c["tagline"],
            "belongs_to_collection": c["belongs_to_collection"], "wikipedia_url": w["url"],
            "imdb_link": w["imdb_link"], "runtime": zero_fallback(c["runtime"], w["running_time"]),
            "budget": zero_fallback(c["budget"], w["budget"]), "revenue": zero_fallback(c["revenue"], w["box_office"]),
            "release_date": c["release_date"], "popularity": c["popularity"], "vote_average": c["vote_average"],
            "vote_count": c["vote_count"], "genres": c["genres"], "original_language": c["original_language"],
            "overview": c["overview"], "spoken_languages": c["spoken_languages"],
            "production_companies": c["production_companies"], "production_countries": c["production_countries"],
        }
        for name, key in lists.items():
            row[name] = string_array(w["rec"].get(key))
        out.append(row)
    return out
