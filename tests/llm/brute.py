"""Plain versions of the operators for small inputs, and the rows they are tried on."""

import re
import string
from collections import defaultdict

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(draw, words, vocabulary=400):
    """Invented prose for the test; words follow a skewed distribution."""
    return " ".join("w" + str(int(draw.random() ** 2 * vocabulary)) for _ in range(words))


def repeats(docs, length):
    """Each text without bytes covered by a string of ``length`` bytes that starts earlier; bytes and runs removed."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            piece = raw[at : at + length]
            if piece in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(piece)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[doc_id] = bytes(b for b, g in zip(raw, gone) if not g), sum(gone), runs
    return out


def without_lines(docs, lines=3):
    """Texts without repeated passages; a final line break ends the last line and starts none."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        end = "\n" if (text or "").endswith("\n") else ""
        rows, covered = (text or "").removesuffix("\n").split("\n"), set()
        for at in range(len(rows) - lines + 1):
            window = tuple(rows[at : at + lines])
            if window in seen:
                covered.update(range(at, at + lines))
            seen.add(window)
        kept = [row for i, row in enumerate(rows) if i not in covered]
        out[doc_id] = "\n".join(kept) + (end if kept else "")
    return out


def components(docs, size, percent=80):
    sets = {}
    for doc_id, text in docs:
        words = WORD.findall((text or "").translate(FOLD))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a != b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                links[a].add(b)
    out = {}
    for doc_id in sorted(sets):
        if doc_id not in out:
            waiting = [doc_id]
            while waiting:
                one = waiting.pop()
                if one not in out:
                    out[one] = doc_id
                    waiting.extend(links[one])
    return {d: (len(sets[d]), out[d]) for d in sets}
