"""Secrets in texts: strong patterns, and weak parts of credentials linked by closeness.

Three kinds of span are always reported: values assigned to a secret's name
(``assign``), cloud access ids (``access``) and long runs of hex digits
(``hex``). Three weak kinds say little alone: account names (``identifier``),
mixed random-looking runs (``secret``) and addresses (``endpoint``). A weak span
is reported only if the parts that complete a credential start within
``SCOPE`` characters of it. That interval join runs per document on cells of
``SCOPE`` characters: the first and last start of each role in a cell decide it
exactly, so no two spans are ever paired up.

Everything is DataFrame operations on whole texts. Positions count code
points, from 0, with exclusive ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import unused, written

SCOPE = 400
_NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCOUNT = r"""(user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
# Kind, pattern and the role it plays in a credential; strong kinds come first. A run that
# is long enough is matched whole, so its least length can be part of the pattern.
STRONG = [("assign", f"(?i){_NAME}", "secret"),
          ("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
          ("hex", r"[0-9a-f]{24,}", "secret")]
WEAK = [("identifier", f"(?i){_ACCOUNT}", "identifier"),
        ("secret", r"[A-Za-z0-9+/_=-]{20,}", "secret"),
        ("endpoint", r"""https?://[^\s"'<>]+""", "endpoint")]
KINDS = STRONG + WEAK
# The roles that must be near for a weak span of a role to be reported.
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
_CHUNK = 1024
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _keep(kind: str, hit: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(hit, f"(?i){_NAME}", 2)) >= 6
    if kind == "secret":
        return hit.rlike("[0-9]") & hit.rlike("[A-Z]") & hit.rlike("[a-z]")
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where the use lies in a lambda that runs many times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value of a non-empty array merged with all before it, for an associative ``merge``.

    Appending to an array copies it. So the values are folded in about sqrt(n)
    parts of that length, and each part is then merged with what came before it.
    """
    def fold(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, value: F.concat(done, F.array(
            F.when(F.size(done) == 0, value).otherwise(merge(F.get(done, F.size(done) - 1), value)))))

    def parts(every: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(every))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(every), length), lambda first: fold(F.slice(every, first, length)))

    def joined(parts: Column) -> Column:
        return _let(fold(F.transform(parts, lambda part: F.get(part, F.size(part) - 1))), lambda ends: F.flatten(
            F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(
                _let(F.get(ends, i - 1), lambda end: F.transform(part, lambda value: merge(end, value)))))))

    return _let(_let(values, parts), joined)


def _located(hits: Column, gaps: Column, kind: int) -> Column:
    """Spans of the matches ``hits``, which lie between the pieces ``gaps`` of a text."""
    ends = _running(F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit)),
                    lambda a, b: a + b)
    return F.array_compact(F.zip_with(ends, hits, lambda end, hit: F.when(_keep(KINDS[kind][0], hit), F.struct(
        (end - F.length(hit)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))))).cast(_SPANS)


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """(doc_id, content, weak) with the weak spans that others complete."""
    roles = F.array(*[F.lit(role) for _, _, role in KINDS])
    parts = (found.where(F.size("weak") > 0).select("doc_id", "content", F.inline(F.concat("strong", "weak")))
             .distinct().withColumn("role", F.get(roles, F.col("kind")))
             .withColumn("cell", F.floor(F.col("start") / scope)))
    cells = parts.groupBy("doc_id", "content", "role", "cell").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    needs = F.create_map(*[x for role, others in COMPLETED_BY.items()
                           for x in (F.lit(role), F.array(*[F.lit(o) for o in others]))])
    wanted = (parts.where(F.col("kind") >= len(STRONG)).withColumn("needs", needs[F.col("role")])
              .select("doc_id", "content", "start", "kind", "end", "needs", F.explode("needs").alias("role"), "cell")
              .withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1))))
    a, b = wanted.alias("a"), cells.alias("b")
    near = (a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.content") == F.col("b.content"))
                   & (F.col("a.role") == F.col("b.role")) & (F.col("a.cell") == F.col("b.cell")))
            .where((F.col("last") >= F.col("start") - scope) & (F.col("first") <= F.col("start") + scope))
            .groupBy("a.doc_id", "a.content", "start", "kind", "end", "needs")
            .agg(F.count_distinct("a.role").alias("roles")).where(F.col("roles") == F.size("needs")))
    return near.groupBy("doc_id", "content").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """(doc_id, content, strong, linked) for every row of ``docs``.

    ``strong`` and ``linked`` are the strong spans and the completed weak
    spans, as structs of start, kind (position in ``KINDS``) and end, in that
    order. ``content`` is a hash of the text, which tells apart documents that
    share an id. A null text counts as empty and has no spans; repeated rows
    each get their spans; other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    hits = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("content"), *[
        F.regexp_extract_all(body, F.lit(pattern), F.lit(0)).alias(f"hits_{kind}") for kind, pattern, _ in KINDS])
    spans = [F.when(F.size(f"hits_{kind}") > 0,
                    _located(F.col(f"hits_{kind}"), F.split("text", pattern, -1), k))
             .otherwise(F.array().cast(_SPANS)) for k, (kind, pattern, _) in enumerate(KINDS)]
    found = written(hits.select("doc_id", "content", F.array_sort(F.concat(*spans[:len(STRONG)])).alias("strong"),
                                F.concat(*spans[len(STRONG):]).alias("weak")), "secrets")
    linked = _linked(found, scope)
    a, b = found.alias("a"), linked.alias("b")
    return a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.content") == F.col("b.content")),
                  "left").select("a.doc_id", "a.content", "strong",
                                 F.array_sort(F.coalesce("linked", F.array().cast(_SPANS))).alias("linked"))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind, _, _ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _marked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` for its sorted ``spans``, of which there is at least one.

    The text is cut into chunks once, so that a piece is found without counting
    characters from the start of the text.
    """
    def piece(chunks: Column, start: Column, end: Column) -> Column:
        first, last = (start / _CHUNK).cast("int"), (end / _CHUNK).cast("int")
        inside = F.substring(F.get(chunks, first), start % _CHUNK + 1, end - start)
        across = F.concat(F.substring(F.get(chunks, first), start % _CHUNK + 1, F.lit(_CHUNK)),
                          F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                          F.coalesce(F.substring(F.get(chunks, last), F.lit(1), end % _CHUNK), F.lit("")))
        return F.when(start >= end, "").when(first == last, inside).otherwise(across)

    def pieces(known: Column) -> Column:
        chunks, reached, end = known["chunks"], known["reached"], known["length"]
        before = F.transform(spans, lambda span, i: F.when(
            (i == 0) | (span["start"] >= F.get(reached, i - 1)),
            F.concat(piece(chunks, F.coalesce(F.get(reached, i - 1), F.lit(0)), span["start"]), F.lit(mark))))
        return F.concat(F.array_join(before, ""), piece(chunks, F.get(reached, F.size(reached) - 1), end))

    known = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0)).alias("chunks"),
                     _running(F.transform(spans, lambda span: span["end"]), F.greatest).alias("reached"),
                     F.length(text).alias("length"))
    return _let(known, pieces)


def redact_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``mark``.

    All rows and columns stay; a text without secrets, or a null one, is left
    as it is. Overlapping spans become one mark.
    """
    found = find_secrets(docs, doc_id, text)
    own, content, held = (unused(docs, name) for name in ("_id", "_content", "_spans"))
    spans = (found.select(F.col("doc_id").alias(own), F.col("content").alias(content),
                          F.array_sort(F.concat("strong", "linked")).alias(held))
             .where(F.size(held) > 0).distinct())
    body = F.col(text)
    joined = docs.join(spans, F.col(doc_id).eqNullSafe(F.col(own)) & (F.xxhash64(body) == F.col(content)), "left")
    return joined.select(*[F.when(F.col(held).isNull(), body).otherwise(_marked(body, F.col(held), mark)).alias(c) if c == text
                           else F.col(c) for c in docs.columns])
