"""Document fingerprints from closed syncmers, in built-in functions only.

A run of `RUN_WORDS` words is an anchor when the smallest hash of its inner word pairs belongs to its first or
last pair. Whether a run is an anchor depends on its own words alone, so a change elsewhere in the text
leaves it in place, and anchors that two documents share show by their positions which passages match.
A fingerprint is the text's own hash and the `SKETCH_SIZE` smallest anchor hashes, so its size is fixed.
The likeness of two texts is worked out from all their anchors and where these stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 4
SKETCH_SIZE = 64

#: Texts of fewer words also have their anchors among single characters in the sketch, and are compared by these.
SHORT_TEXT_WORDS = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, also where `use` reads it once per array element."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """The text's anchors in order, as structs of `hash` (32 bits) and `position` (word number from 0).

    A text of fewer than `RUN_WORDS` words, or without any anchor, has one made of all its words. A text
    without words, or a null one, has none.
    """

    return _let(_words(text), _anchors)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")


def _anchors(units: Column) -> Column:
    def of_units(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        whole = F.array(F.struct(_short(F.xxhash64(words)).alias("hash"), F.lit(0).alias("position")))
        found = _let(hashes, lambda h: _let(F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b)), of_pairs))
        return (
            F.when(F.size(words) == 0, F.slice(whole, 1, 0))
            .when(F.size(words) < RUN_WORDS, whole)
            .otherwise(_let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(whole)))
        )

    def of_pairs(pairs: Column) -> Column:
        def at_edge(i: Column) -> Column:
            first, middle, last = pairs[i], pairs[i + 1], pairs[i + 2]
            return (first <= middle) | (last <= middle)

        starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - RUN_WORDS), at_edge)
        return F.transform(
            starts, lambda i: F.struct(_short(F.xxhash64(pairs[i], pairs[i + 2])).alias("hash"), i.alias("position"))
        )

    return of_units(units)


def _short(h: Column) -> Column:
    return h.bitwiseAND(F.lit(0xFFFFFFFF))


def sketch(text: Column, found: Column) -> Column:
    """The smallest distinct hashes of the text's anchors `found`, ascending."""
    with_letters = F.concat(found, _let(F.split(F.coalesce(text, F.lit("")), ""), _anchors))
    short = (F.size(found) > 0) & _is_short(text)
    hashes = F.transform(F.when(short, with_letters).otherwise(found), lambda a: a["hash"])
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)


def as_text(text: Column, sketch_of_text: Column) -> Column:
    """The fingerprint: hexadecimal digits of the text's hash and of its sketch. Null counts as empty."""
    digits = F.transform(sketch_of_text, lambda h: F.lpad(F.hex(h), 8, "0"))
    return F.concat_ws("", F.lpad(F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), 16, "0"), F.lit("-"), F.array_join(digits, ""))


def letter_anchors(text: Column) -> Column:
    """Anchors among the characters of the text's words, as `anchors` finds them among words."""
    return _let(_words(text), lambda words: _let(F.filter(F.split(F.array_join(words, " "), ""), lambda c: c != ""), _anchors))


def _is_short(text: Column) -> Column:
    return F.size(F.filter(F.split(text, r"\s+", SHORT_TEXT_WORDS + 2), lambda w: w != "")) < SHORT_TEXT_WORDS


def likeness(text: Column, found: Column, other_text: Column, other_found: Column) -> Column:
    """Share of all anchors of two texts that match in the same order, 0 to 1; two texts without words are alike.

    `found` and `other_found` are the texts' `anchors`. If either text has fewer than `SHORT_TEXT_WORDS` words,
    both are compared by their characters instead. Null counts as empty.
    """
    text, other_text = F.coalesce(text, F.lit("")), F.coalesce(other_text, F.lit(""))
    by_letters = _let(letter_anchors(text), lambda a: _let(letter_anchors(other_text), lambda b: _share(a, b)))
    return F.when(_is_short(text) | _is_short(other_text), by_letters).otherwise(_share(found, other_found))


def _share(a: Column, b: Column) -> Column:
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(_let(_in_order(a, b), lambda n: n / (total - n)))


def _left(pair: Column) -> Column:
    return F.shiftright(pair, 32)


def _right(pair: Column) -> Column:
    return pair.bitwiseAND(F.lit(0xFFFFFFFF))


def _pairs(a: Column, b: Column, shift: Column) -> Column:
    """Positions in `a` and `b` (upper and lower 32 bits) of anchors with one hash, by their position in `a`.

    Anchors that occur several times are paired with the nearest one, with `b` moved back by `shift` words.
    """
    # hash, position and side in one number: equal numbers match in place, and sorting puts the others side by side
    room = F.greatest(shift, F.lit(0))
    tagged = lambda found, moved: F.transform(found, lambda x: F.shiftleft(x["hash"], 32).bitwiseOR((x["position"] + moved) * 2))
    place = lambda x: F.shiftright(_right(x), 1) - room
    pair_of = lambda in_a, in_b: F.shiftleft(place(in_a), 32).bitwiseOR(place(in_b) + shift)

    def neighbours(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        matches = (F.shiftrightunsigned(differ, 32) == 0) & (differ.bitwiseAND(F.lit(1)) == 1)
        x_first = x.bitwiseAND(F.lit(1)) == 0
        return F.when(matches, F.when(x_first, pair_of(x, y)).otherwise(pair_of(y, x)))

    def all_pairs(of_a: Column, of_b: Column, same: Column) -> Column:
        others = F.concat(F.array_except(of_a, same), F.transform(F.array_except(of_b, same), lambda x: x + 1))
        near = _let(F.sort_array(others), lambda m: F.array_compact(F.zip_with(m, F.slice(m, 2, F.size(m)), neighbours)))
        return F.sort_array(F.concat(F.transform(same, lambda x: pair_of(x, x)), near))

    return _let(
        tagged(a, room),
        lambda of_a: _let(tagged(b, room - shift), lambda of_b: _let(F.array_intersect(of_a, of_b), lambda same: all_pairs(of_a, of_b, same))),
    )


def _in_order(a: Column, b: Column) -> Column:
    """How many anchors of `a` match one of `b` along the heaviest sequence of passages in the same order in both.

    A passage is a run of pairs with one offset between their positions. Where two passages overlap, the later
    one counts from the end of the earlier.
    """
    none = F.lit(0).cast("long")
    offset = lambda pair: _right(pair) - _left(pair)

    def aligned(pairs: Column) -> Column:
        offsets = F.sort_array(F.transform(pairs, offset))
        middle = F.coalesce(F.get(offsets, F.floor(F.size(pairs) / 2).cast("int")), none)
        return _let(middle, lambda shift: F.when(shift == 0, pairs).otherwise(_pairs(a, b, shift)))

    def heaviest(pairs: Column) -> Column:
        is_start = lambda i: (i == 0) | (offset(pairs[i]) != offset(F.get(pairs, i - 1)))
        starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), is_start)
        until = lambda s: F.concat(F.slice(s, 2, F.size(s)), F.array(F.size(pairs)))
        runs = _let(starts, lambda s: F.zip_with(s, until(s), lambda i, j: F.struct(i.alias("start"), j.alias("until"))))
        nothing = F.array(_end(F.lit(-1), F.lit(-1), none))
        totals = lambda ends: F.array_max(F.transform(ends, lambda e: e["total"]))
        counted = F.aggregate(runs, nothing, lambda ends, run: _with_run(pairs, ends, run), totals)
        return F.when(F.size(pairs) == 0, none).otherwise(counted)

    return _let(_let(_pairs(a, b, none), aligned), heaviest)


def _end(left: Column, right: Column, total: Column) -> Column:
    return F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"), total.cast("long").alias("total"))


def _with_run(pairs: Column, ends: Column, run: Column) -> Column:
    """`ends` and the best sequence that ends with `run`, without those that it makes needless."""
    first, last, size = pairs[run["start"]], pairs[run["until"] - 1], run["until"] - run["start"]

    def total(end: Column) -> Column:
        follows = lambda pair: (_left(pair) > end["left"]) & (_right(pair) > end["right"])
        rest = F.size(F.filter(F.slice(pairs, run["start"] + 1, size), follows))
        return F.when(_right(last) > end["right"], end["total"] + F.when(follows(first), size).otherwise(rest))

    def added(most: Column) -> Column:
        needed = F.filter(ends, lambda e: (e["right"] < _right(last)) | (e["total"] > most))
        return F.concat(needed, F.array(_end(_left(last), _right(last), most)))

    return _let(F.array_max(F.transform(ends, total)), added)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, `fingerprint` and `anchors` of every document."""
    found = docs.select("doc_id", "text", anchors(F.col("text")).alias("anchors"))
    return found.select("doc_id", as_text(F.col("text"), sketch(F.col("text"), F.col("anchors"))).alias("fingerprint"), "anchors")
