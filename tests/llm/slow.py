"""Plain versions of the corpus operators that the tests compare with."""

from __future__ import annotations

import heapq
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_data(text: str) -> str:
    def valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if valid(kind, m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def near_duplicate_groups(documents: list[tuple[int, str | None]]) -> list[tuple[int, int, int]]:
    sets = {}
    for key, text in documents:
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return sorted((key, len(sets[key]), group[key]) for key in sets)


def quality_counts(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i: i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def warc_payload_sizes(content: bytes) -> list[int]:
    sizes = []
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert rest[size: size + 4] == b"\r\n\r\n"
        sizes.append(size)
        content = rest[size + 4:]
    return sorted(sizes)


def runs(words: list[str], least: int = 24, periods: int = 3) -> list[tuple[int, int, int]]:
    """All maximal stretches with a smallest period, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, periods * period) and not any(
                    s <= start and start + length <= s + n and period % p == 0 for s, n, p in found):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and result of the cheapest repair of (role, text, fault), by searching all edit lists in order."""
    waiting, best = [(0, "", 0, "", ())], {}
    while True:
        cost, edits, place, last, done = heapq.heappop(waiting)
        if place == len(turns) and last in ("", "a"):
            return cost, edits, list(done)
        if (place, last) in best:
            continue
        best[place, last] = True
        follows = "a" if last == "u" else "u"
        role = {"a": "assistant", "u": "user"}[follows]
        heapq.heappush(waiting, (cost + 3, edits + "I", place, follows, (*done, (role, ""))))
        if place < len(turns):
            own, text, fault = turns[place]
            heapq.heappush(waiting, (cost + 4, edits + "D", place + 1, last, done))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(waiting, (cost + extra + 3, edits + "R", place + 1, follows, (*done, (role, text))))
                if own[:1] == follows or (last == "" and own[:1] == "s"):
                    heapq.heappush(waiting, (cost + extra, edits + "K", place + 1, own[:1], (*done, (own, text))))


def fault_of(turn: tuple[str, str], earlier: list[tuple[str, str]]) -> str:
    visible = re.findall(r"[^\x20\x09-\x0D]", turn[1])
    return "blank" if not visible else "duplicate" if turn in earlier else "" if visible[-1] in ".!?" else "truncated"
