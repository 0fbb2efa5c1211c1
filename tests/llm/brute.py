"""Plain single-process statements of what the operators return, for small inputs."""

import hashlib
import re

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_overlap(documents, items, length=10):
    windows = {}
    for item, text in items:
        words = ALNUM_WORD.findall((text or "").translate(UPPER))
        n = min(length, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    out = []
    for doc, text in documents:
        words, hit, found = ALNUM_WORD.findall((text or "").translate(UPPER)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if items_of := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_of
        found.discard(None)
        out.append((doc, len(words), len(hit), len(found), sha256(",".join(sorted(map(str, found)))), bool(hit)))
    return out


def without_repeats(documents, length=50):
    first = {}
    split = [(doc, SPACE_WORD.findall(text or "")) for doc, text in documents]
    for doc, words in split:
        for i in range(len(words) - length + 1):
            key = tuple(words[i : i + length])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if doc is not None and first[tuple(words[i : i + length])] < doc:
                gone.update(range(i, i + length))
        out.append((doc, len(words), len(gone), sha256(" ".join(w for i, w in enumerate(words) if i not in gone))))
    return out


def near_duplicate_groups(documents, shingle=3, max_bits=2):
    import xxhash
    prints = []
    for _, text in documents:
        words = SPACE_WORD.findall((text or "").translate(UPPER))
        n = min(shingle, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1 if n else 0)]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = {p: p for p in prints}
    distinct = sorted(group)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= max_bits and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    first = {}
    for (doc, _), p in zip(documents, prints):
        first[group[p]] = min((x for x in (first.get(group[p]), doc) if x is not None), default=None)
    return [(doc, f"{p:016x}", first[group[p]]) for (doc, _), p in zip(documents, prints)]


def text_statistics(documents):
    out = []
    for doc, text in documents:
        text = text or ""
        words, lines, seen, counts = SPACE_WORD.findall(text), 0, set(), {}
        for line in text.split("\n"):
            if SPACE_WORD.search(line):
                lines += line in seen
                seen.add(line)
        for i in range(len(words) - 2):
            counts.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for at in counts.values() if len(at) > 1 for i in at for k in range(3)}
        n = len(words)
        out.append((doc, n, sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), lines, len(repeated), n < 50 or 100 * len(repeated) > 50 * n))
    return out


def line_dedup(documents, least=10):
    blanks, counts = " \t\n\x0b\f\r", {}
    split = [(doc, (text or "").split("\n")) for doc, text in documents]
    for _, lines in split:
        for key in {line.strip(blanks).translate(UPPER) for line in lines}:
            counts[key] = counts.get(key, 0) + 1
    out = []
    for doc, lines in split:
        kept = [x for x in lines if not (key := x.strip(blanks).translate(UPPER)) or counts[key] < least]
        out.append((doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


def source_targets(sizes, weights=(1, 2, 3), most=3):
    """Targets per source, sharing out again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: float(most * sizes[s]) for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return targets


def token_alignment(documents, byte_bpe, pieces):
    from collections import Counter
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    bpe, model = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
    bpe.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    spelled_a = lambda i: bytes(symbols[c] for c in bpe.id_to_token(i))
    spelled_b = lambda i: bytes.fromhex(model.id_to_piece(i)[3:5]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for doc, text in documents:
        a, b = (bpe.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        parts_a, parts_b = [*map(spelled_a, a)], [*map(spelled_b, b)]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            a = b = parts_a = parts_b = []
        groups, i, j = [], 0, 0
        while i < len(a):
            start_a, start_b, end_a, end_b = i, j, len(parts_a[i]), len(parts_b[j])
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a += len(parts_a[i])
                else:
                    j += 1
                    end_b += len(parts_b[j])
            i, j = i + 1, j + 1
            groups.append((a[start_a:i], b[start_b:j]))
        links = [(x, y) for one, other in groups for x in one for y in other]
        counts.update(set(links))
        rows.append((doc, len(a), len(b), groups, links))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(highest.get(x, 0), n)
    written = lambda groups: ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in groups)
    return [(doc, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links), sha256(written(groups)) if groups else "")
            for doc, n_a, n_b, groups, links in rows]


def top_products(rows, k):
    """``rows`` are (id, vector of whole numbers or None, whether it asks)."""
    out = []
    for q, (query, vector, asks) in enumerate(rows):
        if asks and vector is not None:
            found = [(-sum(x * y for x, y in zip(vector, other)), i) for r, (i, other, _) in enumerate(rows) if r != q and other is not None and len(other) == len(vector)]
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return out


def spelling_variants(texts, least_letters, least_count, times):
    from collections import Counter

    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(UPPER)) if len(word) >= least_letters)
    counts = {word: n for word, n in counts.items() if n >= least_count}
    shorter = lambda word: {word[:i] + word[i + 1 :] for i in range(len(word))}
    one_edit = lambda a, b: a in shorter(b) or b in shorter(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    near = {word: sorted((-n, other) for other, n in counts.items() if one_edit(word, other)) for word in counts}
    form = {word: found[0][1] for word, found in near.items() if found and -found[0][0] >= times * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return [(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()]
