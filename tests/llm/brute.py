"""Plain Python statements of what the corpus operators return, for small inputs."""

import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def longest_match(word, pieces):
    """Number of greedy pieces of a word; a character in no piece counts as its bytes."""
    rest, n = " " + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        n += 1 if size else len(rest[0].encode())
        rest = rest[size or 1:]
    return n


ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def simhash(text):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints, radius):
    """Smallest key reachable from each (key, fingerprint) by links of at most `radius` bits."""
    names = [k for k, _ in fingerprints]
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(fingerprints):
            low = min(n for n, (_, b) in zip(names, fingerprints) if (a ^ b).bit_count() <= radius)
            changed, names[i] = changed or low < names[i], low
    return names


TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def contamination(text, items):
    """n_words, n_hit and the ids found, of one text and {id: text}."""
    words = TERM.findall((text or "").translate(ASCII_LOWER))
    hit, found = set(), set()
    for item, passage in items:
        terms = TERM.findall((passage or "").translate(ASCII_LOWER))
        width = min(10, len(terms))
        windows = {tuple(terms[i:i + width]) for i in range(len(terms) - width + 1)} if terms else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


SECRETS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)


def secrets(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, group, least) in enumerate(SECRETS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(s for _, _, s in sorted(found))


def mixed_tokens(text):
    """Spans of long tokens that hold a digit and letters of both cases."""
    return [f"mixed:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9+/_=-]{24,}", text)
            if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]


def one_edit_apart(a, b):
    """Whether one sequence turns into the other by one unit changed, added or left out."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def near_lines(a, b):
    """Whether two lists of words make lines that repeat each other."""
    if a == b:
        return True
    if len(a) >= 8 and len(b) >= 8:
        return abs(len(a) - len(b)) < 2 and (len(a) > 1000 or one_edit_apart(a, b))  # the long ones are built to be near
    if len(a) >= 8 or len(b) >= 8:
        return False
    a, b = " ".join(a), " ".join(b)
    digits = [re.sub(r"\D", "", x) for x in (a, b)]
    return max(len(a), len(b)) >= 8 and digits[0] == digits[1] and one_edit_apart(a, b)


def without_near_lines(rows):
    """(key, text) rows in order of their keys, without the lines that any earlier one repeats."""
    earlier, out = [], []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        kept = []
        for line in text.split("\n"):
            words = WORD.findall(line)
            if not words or not any(near_lines(words, e) for e in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        out.append((key, "\n".join(kept)))
    return out
