"""Every query over documents and pages against a plain restatement in Python.

The rows hold nulls, empty and long texts, ties and repeats. All credentials,
card numbers and addresses in them are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from laborcost.llm import queries

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_LOWER = {c: c + 32 for c in range(65, 91)}


def invented_rows() -> tuple[list, list, list, list]:
    """Documents, labels, benchmark items and pages, made up for the tests."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abdefilnorstu", k=rng.randint(1, 7))) for _ in range(400)] + ["über", "été", "ñandú", "日本"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [prose(rng.randint(1, 250)) for _ in range(60)]
    base = prose(120).split()
    for _ in range(25):  # near copies, some linked only through others
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        base = copy if rng.random() < 0.5 else base
        docs.append(" ".join(copy))
    items = [prose(n) for n in (14, 30, 10, 4, 1)] + ["", None, "Äpfel und Birnen"]
    docs += [f"{prose(20)} {items[0].upper() if items[0].isascii() else items[0]}, {prose(9)}", items[1], f"{prose(3)}-{items[1][20:]}", f"x {items[3]} y", "äpfel UND birnen", "Äpfel UND birnen"]
    docs += ["", None, " \t\n ", "one", "Two words", "a b c", "a b c", "A B C", "ab " * 3000, "=" * 30000, "1" * 30000, "a." * 9000 + "@", "x@y.z" * 40, "é" * 5000]
    docs += ["password=hunter22x and é token: 'abcdefgh', toKen = short, paſſwd=longenough1 api-key=12345678 api_key=\"A/b+c=d.e\"",
             "AKIAABCDEFGHIJKL AKIAABCDEFGHIJK xAKIAAKIAAKIAAKIA1 " + "0123456789abcdef" * 2 + " " + "a" * 31 + "G" + "f" * 70,
             "mail a.b+c@x-y.example.com_d@e.f, é ip 1.2.3.4.5.6.7.8 255.255.255.255 256.1.1.1 007.0.0.1 1.2.3 card 4111 1111 1111 1111 4111-1111-1111-1112 "
             "phone +1 (555) 010-9999 +12 +49 30 1234567890123 iban GB82 WEST 1234 5698 7654 32 😀 a@b.c 4111111111111111",
             "The MIT License. mit-license! MIT licenses; the GNU General Public\nLicense and apache\x00license. Released under the MIT License."]
    passage = "\n".join(prose(30) for _ in range(3))
    docs += [f"{prose(5)}\n{passage}\n{prose(6)}" for _ in range(4)]
    documents = [(i, t) for i, t in enumerate(docs)] + [(3, docs[3]), (3, "the same id with another text"), (None, docs[5]), (None, None)]
    labels = [(i, i % 2) for i in range(0, 60)] + [(None, 1), (2, None), (10_000, 1)]
    pages = [(i, f"http://example.com/{i}", f"<p>{prose(i % 9 * 10)}</p>") for i in range(40)]
    pages += [(100 - i, None if i % 3 else f"http://e.org/ü {i}", "<b>é</b>" + "same " * 40) for i in range(20)] + [(50, "u", "short"), (51, "u", "short"), (7, "u", None), (None, "u", "")]
    return documents, labels, [(f"item{i}", t) for i, t in enumerate(items)], pages


@pytest.fixture(scope="module", params=["invented", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "odd":
        return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")
    path = tmp_path_factory.mktemp("texts")
    documents, labels, items, pages = invented_rows()
    columns = lambda rows, *names: pa.table({n: pa.array([r[i] for r in rows]) for i, n in enumerate(names)})
    # Columns beyond those that are read, with names that the operators use themselves.
    extra = {"hash": 1, "n": 2, "spans": 3, "key": 4, "row": 5, "words": 6, "start": 7}
    clash = columns(documents, "doc_id", "text")
    for name, value in extra.items():
        clash = clash.append_column(name, pa.array([value] * len(clash)))
    pq.write_table(clash, path / "documents.parquet", row_group_size=40)
    pq.write_table(columns(labels, "doc_id", "quality"), path / "labels.parquet")
    pq.write_table(columns(items, "item_id", "text"), path / "benchmark.parquet")
    pq.write_table(columns(pages, "page_id", "url", "html"), path / "pages.parquet")
    return str(path)


def read(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(table.column(c).to_pylist() for c in columns)))


def same(found, wanted) -> None:
    found, wanted = Counter(tuple(r) for r in found), Counter(wanted)
    assert found == wanted, (list((found - wanted).items())[:3], list((wanted - found).items())[:3])


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans: list[tuple], kinds: list[str]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]))))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def check_spans(found, folder: str, kinds: list[str], spans_of) -> None:
    wanted = []
    for name, text in read(folder, "documents", "doc_id", "text"):
        spans = spans_of(text or "")
        count = Counter(k for k, *_ in spans)
        wanted.append((name, *(count[k] for k in kinds), sha(listed(spans, kinds))))
    rows = found.collect()
    same([r[:-1] for r in rows], wanted)
    for r in rows:
        base = ",".join(s for s in r["spans"].split(",") if s.split(":")[0] in kinds)
        assert sha(base) == r["base_sha256"]


def test_credentials(spark, folder):
    assign = re.compile(r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)

    def spans(text):
        return ([("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
                + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])
    check_spans(queries.credential_links(spark, folder), folder, ["assign", "access", "hex"], spans)


def test_personal_data(spark, folder):
    digits = lambda t: re.sub("[^0-9]", "", t)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

    def spans(text):
        return ([("email", *m.span()) for m in (email.finditer(text) if "@" in text and len(text) < 15000 else ())]
                + [("ip", *m.span()) for m in (re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if "." in text else ())
                   if all(int(p) <= 255 for p in m[0].split("."))]
                + [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
                + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15])
    check_spans(queries.personal_data_spans(spark, folder), folder, ["email", "ip", "card", "phone"], spans)


def test_quality_statistics(spark, folder):
    wanted = []
    for name, text in read(folder, "documents", "doc_id", "text"):
        text = text or ""
        words = SPACE_WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if SPACE_WORD.search(line)]
        wanted.append((name, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                       len(words) < 50 or 100 * repeated > 50 * len(words)))
    rows = queries.quality_verdicts(spark, folder).collect()
    same([r[:7] for r in rows], wanted)
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_benchmark_leaks(spark, folder):
    cut = lambda text: ALNUM_WORD.findall((text or "").translate(TO_LOWER))
    windows = defaultdict(set)
    for item, text in read(folder, "benchmark", "item_id", "text"):
        words = cut(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    sizes, wanted = {len(w) for w in windows}, []
    for name, text in read(folder, "documents", "doc_id", "text"):
        words, hit, items = cut(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))):
                    hit |= set(range(i, i + size))
                    items |= found
        wanted.append((name, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert any(w[-1] for w in wanted)
    same(queries.benchmark_leaks(spark, folder).collect(), wanted)


def test_near_copy_groups(spark, folder):
    rows = read(folder, "documents", "doc_id", "text")
    sets = []
    for _, text in rows:
        words = SPACE_WORD.findall((text or "").translate(TO_LOWER))
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))})
    lists, group = defaultdict(list), list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in lists[s])
        for j, n in shared.items():
            if 100 * n >= 90 * (len(own) + len(sets[j]) - n):
                group[top(i)] = top(j)
        for s in own:
            lists[s].append(i)
    least = {}
    for i, (name, _) in enumerate(rows):
        if name is not None:
            least[top(i)] = min(name, least.get(top(i), name))
    found = queries.near_copy_groups(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    same(found, [(name, len(sets[i]), least.get(top(i))) for i, (name, _) in enumerate(rows)])


def test_licenses(spark, folder):
    phrases, wanted = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}, []
    for name, text in read(folder, "documents", "doc_id", "text"):
        words = ALNUM_WORD.findall((text or "").translate(TO_LOWER))
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        wanted.append((name, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))))
    rows = queries.license_labels(spark, folder).collect()
    same([r[:6] for r in rows], wanted)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in rows)


def test_packing(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = Counter()
    ids_of = defaultdict(list)
    for name, text in read(folder, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted[name] += len(ids)
        ids_of[name].append(ids)
    rows = queries.packed_sequences(spark, folder).collect()
    total, sequences = Counter(), defaultdict(list)
    for r in rows:
        total[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces = (ids[r["start"]:r["start"] + r["length"]] for ids in ids_of[r["doc_id"]] if len(ids) == r["doc_tokens"])
        assert r["ids_crc32"] in {zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p)) for p in pieces}
    assert total == wanted
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 4096 and at & (at - 1) == 0, "a sequence needs no padding"


def test_language_model(spark, folder):
    rows = read(folder, "documents", "doc_id", "text")
    held = lambda name: name is not None and zlib.crc32(str(name).encode()) % 10 == 0
    cut = lambda text: [*SPACE_WORD.findall((text or "").translate(TO_LOWER)), None]
    counts = Counter(t for name, text in rows if not held(name) for t in cut(text))
    total, floor = sum(counts.values()), 0.1 * (len(counts) + 1)
    wanted = sorted(((name is None, name or 0, len(t := cut(text)), sum(w in counts for w in t), sum(math.log10((counts[w] + 0.1) / (total + floor)) for w in t)), held(name)) for name, text in rows)
    found = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["base_score"]), r["held_out"])
                   for r in queries.text_scores(spark, folder).collect())
    for (got, got_held), (want, want_held) in zip(found, wanted, strict=True):
        assert got[:4] == want[:4] and got_held == want_held and math.isclose(got[4], want[4], rel_tol=1e-9)


def test_archives(spark, folder):
    rows = read(folder, "pages", "page_id", "html")
    groups = defaultdict(list)
    for i, (name, html) in enumerate(rows):
        groups[(html or "").encode()].append((name is None, name or 0, i))
    wanted = []
    for payload, members in groups.items():
        first = min(members)
        for no_name, name, i in members:
            again = len(payload) >= 100 and i != first[2]
            wanted.append((None if no_name else name, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[1] if again else None))
    same(queries.archived_pages(spark, folder).collect(), wanted)


def test_repeated_lines(spark, folder):
    given = Counter(read(folder, "documents", "doc_id", "text"))
    rows = queries.repeated_lines(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(name for name, _ in given.elements())
    assert all((r["doc_id"], r["text"]) in given for r in rows if not r["n_removed"])
    left = Counter(line for r in set(map(tuple, rows)) for line in (r[3] or "").split("\n") if len(line.split()) >= 20)
    assert max(left.values(), default=1) == 1
    before = {line for _, text in given for line in (text or "").split("\n")}
    after = {line for r in rows for line in (r["text"] or "").split("\n")}
    assert before - {""} <= after, "one copy of every line stays"
