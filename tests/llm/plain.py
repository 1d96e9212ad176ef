"""The exact parts of the corpus jobs, stated plainly over lists of ``(doc_id, text)``.

Every function returns one tuple for each document, in the order of the job's columns.
"""

import re
from hashlib import sha256

import xxhash

FOLDED = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SPACED = re.compile("[^\x20\x09-\x0d]+")


def _fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _digest(text):
    return sha256(text.encode()).hexdigest()


def contamination(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = FOLDED.findall(_fold(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add("" if item is None else str(item))
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, found = FOLDED.findall(_fold(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                names = windows.get(tuple(words[i:i + size]))
                if names:
                    found |= names
                    hit |= set(range(i, i + size))
        out.append((doc, len(words), len(hit), len(found), _digest(",".join(sorted(found))), bool(hit)))
    return out


def rule_counts(docs):
    out = []
    for doc, text in docs:
        text = text or ""
        words, seen, repeats = SPACED.findall(text), set(), 0
        for line in text.split("\n"):
            if SPACED.search(line):
                repeats += line in seen
                seen.add(line)
        windows, marked = {}, set()
        for i in range(len(words) - 2):
            windows.setdefault(tuple(words[i:i + 3]), []).append(i)
        for places in windows.values():
            if len(places) > 1:
                marked |= {i + k for i in places for k in range(3)}
        out.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(marked),
                    len(words) < 50 or 100 * len(marked) > 50 * len(words)))
    return out


def secrets(docs):
    assign = re.compile("((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"
                        "[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))[\"']?\x20*[:=]\x20*[\"']?"
                        "([A-Za-z0-9+/_.=-]+)")
    out = []
    for doc, text in docs:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = [k for _, k, _ in spans]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        out.append((doc, kinds.count(0), kinds.count(1), kinds.count(2), _digest(listed)))
    return out


def license_names(docs):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    out = []
    for doc, text in docs:
        words, places, labels = FOLDED.findall(_fold(text)), [], set()
        for name, label in names.items():
            for i in range(len(words) - len(name) + 1):
                if tuple(words[i:i + len(name)]) == name:
                    places.append(i)
                    labels.add(label)
        out.append((doc, len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(labels))))
    return out


def license_labels(docs, names, notices):
    """Labels and best share of every template, compared at every place."""
    out = []
    for doc, text in docs:
        words, labels, best = FOLDED.findall(_fold(text)), set(), 0.0
        for t in names + notices:
            wanted = t.text.split()
            for i in range(len(words) - len(wanted) + 1):
                here = words[i:i + len(wanted)]
                share = sum(a == b for a, b in zip(here, wanted)) / len(wanted)
                exact = all(here[at:at + len(p.split())] == p.split() for p, at in t.phrases.items())
                if exact and share >= t.least:
                    labels.add(t.label)
                    best = max(best, share)
        out.append((doc, ",".join(sorted(labels)), best))
    return out


def passages(docs, window=50):
    split = [(doc, SPACED.findall(text or "")) for doc, text in docs]
    owner = {}
    for doc, words in split:
        for i in range(len(words) - window + 1 if doc is not None else 0):
            key = tuple(words[i:i + window])
            owner[key] = min(doc, owner.get(key, doc))
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1 if doc is not None else 0):
            if owner[tuple(words[i:i + window])] < doc:
                gone |= set(range(i, i + window))
        out.append((doc, len(words), len(gone), _digest(" ".join(w for i, w in enumerate(words) if i not in gone))))
    return out


def fingerprint(text):
    words = SPACED.findall(_fold(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def middles(docs):
    out = []
    for doc, text in docs:
        text = text or ""
        digest, n = _digest("1:" + ("" if doc is None else str(doc))), len(text)
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            out.append((doc, n, "plain", None, None, _digest(text), _digest(text)))
            continue
        form = "spm" if h[3] % 100 < 20 else "psm"
        made = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        out.append((doc, n, form, len(prefix), len(middle), _digest(made), _digest(text)))
    return out


def collocations(docs, threshold, most):
    """Rows of ``(lang, rank, phrase, a, l, r, n, score)`` for documents ``(lang, text)``."""
    counts, words_of = {}, {}
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", _fold(text)):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] = words_of.get(lang, 0) + len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    key = lang, tuple(words[i:i + size])
                    counts[key] = counts.get(key, 0) + 1
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= threshold}
    covered = set()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            covered |= {(lang, words[i:i + size]) for i in range(len(words) - size + 1)
                        if a >= counts[lang, words[i:i + size]]}
    rows = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            n = words_of[lang]
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, n))
    return [(lang, i + 1, phrase.decode(), -a, l, r, n, -score) for lang, found in rows.items()
            for i, (score, a, phrase, l, r, n) in enumerate(sorted(found)[:most])]


def near_duplicates(docs, bits=3):
    prints = [fingerprint(text) for _, text in docs]
    values = sorted(set(prints))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    least = {}
    for (doc, _), value in zip(docs, prints):
        if doc is not None:
            least[find(value)] = min(doc, least.get(find(value), doc))
    return [(doc, f"{value:016x}", least.get(find(value))) for (doc, _), value in zip(docs, prints)]
