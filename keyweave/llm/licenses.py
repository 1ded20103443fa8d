"""Label documents by license wording with an exact set-similarity join.

A document's words are cut into overlapping blocks. A template matches a block
that contains a given share of the template's distinct words. To find all such
blocks without comparing each with each template, words are ordered from rare to
frequent: a block that contains enough of a template must hold one of its few
rarest words (prefix filter), enough template words in all (length filter), and
enough of them from that word on (positional filter). What passes is counted.
Licenses often differ in a single word, which such a share lets be missing, so the
phrases that tell a template from its neighbours have to be there as well.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.text import bind, read, terms


MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
# What the variants with two, three and four clauses share.
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""


def _plain(text: str) -> str:
    return " ".join(re.findall("[0-9a-z]+", text.lower()))


class Template(NamedTuple):
    label: str
    words: str
    containment: float = 0.8
    # Of each group, one phrase has to stand in the block word for word.
    marks: tuple[tuple[str, ...], ...] = ()


# Found word for word; every place is counted.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
# Found as a set of words, so that small changes of wording don't matter.
TEMPLATES = [
    Template("apache-2.0", "licensed under the apache license version 2 0",
             marks=(("apache",), ("version 2", "license 2", "apache 2"))),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", marks=(("nc 4", "nc version 4", "nc license 4"),)),
    # The lesser and the Affero license have a word of their own before "general".
    Template("gpl-3.0", "gnu general public license version 3",
             marks=(("gnu general", "the general", "under general"), ("version 3", "license 3", "or 3"))),
    Template("mit", "released under the mit license", marks=(("mit license", "under the mit", "under mit"),)),
    Template("apache-2.0", _plain(APACHE_HEADER), marks=(("apache",), ("version 2", "license 2", "apache 2"))),
    Template("bsd", _plain(BSD_TEXT), marks=(("redistribution and use", "redistributions of source"),)),
    Template("mit", _plain(MIT_TEXT), marks=(("permission notice", "copyright notice"),)),
]
# A block holds two steps of words and begins a step after the last. Templates of up
# to STEP + 1 words share this step; longer ones get a step that fits the longest.
STEP = 16


def _stands_at(phrase: Column, position: Column) -> Column:
    """Whether the words of ``phrase`` are in the block's ``found`` from ``position`` on."""
    return F.forall(F.transform(phrase, lambda w, i: F.struct((position + i).alias("position"), w.alias("term"))),
                    lambda word: F.array_contains("found", word))


def matching_blocks(documents: DataFrame, templates: list[Template]) -> DataFrame:
    """All blocks that contain enough of a template.

    Columns: ``doc_id``, ``block``, ``label``, ``containment`` (0 to 1), ``found``, the
    block's template words as ``(position, term)``, and ``next_block``, the position where
    the next block begins. The longest template sets the length of the blocks.
    Rows that share a ``doc_id`` should be equal.
    """
    sets = {t: sorted(set(t.words.split())) for t in templates}
    if not all(sets.values()):
        raise ValueError("a template has at least one word")
    length = max([STEP, *(len(t.words.split()) - 1 for t in templates)])
    needed = {t: math.ceil(t.containment * len(words) - 1e-9) for t, words in sets.items()}
    vocabulary = sorted(set().union(*sets.values(), *(p.split() for t in templates for group in t.marks for p in group)))
    if length > STEP:
        # Few texts hold enough words of a long template anywhere; only those are cut into blocks.
        literal = lambda words: F.split(F.lit(" ".join(words)), " ")
        documents = documents.filter(bind(
            F.array_intersect(terms(F.col("text")), literal(sorted(set().union(*sets.values())))),
            lambda held: reduce(Column.__or__, [F.size(F.array_intersect(held, literal(words))) >= needed[t]
                                                for t, words in sets.items()])))
    found = (documents.select("doc_id", F.posexplode(terms(F.col("text"))).alias("position", "term"))
             .filter(F.col("term").isin(vocabulary)))
    # One count for each template word, so the driver holds no more than the templates.
    counts = {r["term"]: r["count"] for r in found.groupBy("term").count().collect()}
    rarest_first = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    place = {w: i for i, w in enumerate(rarest_first)}

    prefixes = []
    for t, words in sets.items():
        words = sorted(words, key=place.get)
        marks = [[phrase.split() for phrase in group] for group in t.marks]
        prefixes += [(t.label, words, needed[t], marks, word, len(words) - i)
                     for i, word in enumerate(words[:len(words) - needed[t] + 1])]
    prefixes = documents.sparkSession.createDataFrame(
        prefixes, "label string, words array<string>, needed int, marks array<array<array<string>>>, "
                  "term string, template_rest int")

    order = F.create_map(*[x for w, i in place.items() for x in (F.lit(w), F.lit(i))])
    step = F.floor(F.col("position") / length)
    blocks = (found.select("*", F.explode(F.array(step, step - 1)).alias("block"))
              .groupBy("doc_id", "block").agg(F.collect_set(F.struct("position", "term")).alias("found"))
              .withColumn("_terms", F.array_sort(F.transform(
                  F.array_distinct(F.transform("found", lambda x: x["term"])),
                  lambda w: F.struct(order[w].alias("place"), w.alias("term"))))))
    return (blocks.select("*", F.posexplode("_terms").alias("_at", "_term"))
            .withColumn("term", F.col("_term.term"))
            .join(F.broadcast(prefixes), "term")
            .filter((F.size("_terms") >= F.col("needed"))
                    & (F.least(F.col("template_rest"), F.size("_terms") - F.col("_at")) >= F.col("needed")))
            .withColumn("_shared", F.size(F.array_intersect(F.transform("_terms", lambda x: x["term"]), "words")))
            .filter("_shared >= needed")
            .filter(F.forall("marks", lambda group: F.exists(group, lambda phrase: F.exists(
                "found", lambda x: _stands_at(phrase, x["position"])))))
            .select("doc_id", "block", "label", (F.col("_shared") / F.size("words")).alias("containment"), "found",
                    ((F.col("block") + 1) * length).alias("next_block"))
            .dropDuplicates(["doc_id", "block", "label"]))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[Template] = TEMPLATES) -> DataFrame:
    """License labels of every document.

    ``places`` lists where each phrase stands word for word (``label``, ``start``);
    ``base_labels`` are the phrases' labels, ``labels`` also those of the templates.
    ``score`` is the greatest share of a phrase or template found, 0 if none
    matched. A text that is null or has no words has no labels.
    """
    exact = [Template(label, words, 1.0) for label, words in phrases.items()]
    wording = F.create_map(*[x for label, words in phrases.items()
                             for x in (F.lit(label), F.split(F.lit(words), " "))])
    # A phrase counts in the block whose first half holds its first word.
    starts = F.when(F.col("_words").isNull(), F.array().cast("array<int>")).otherwise(F.transform(
        F.filter("found", lambda x: (x["position"] < F.col("next_block"))
                 & _stands_at(F.col("_words"), x["position"])),
        lambda x: x["position"]))
    by_length = [[t for t in exact + templates if (len(t.words.split()) > STEP + 1) == long] for long in (False, True)]
    matches = (reduce(DataFrame.unionByName, [matching_blocks(documents, group) for group in by_length if group])
               .withColumn("_words", wording[F.col("label")])
               .withColumn("_starts", starts)
               .filter(F.col("_words").isNull() | (F.size("_starts") > 0)))
    by_document = matches.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.transform("_starts", lambda p: F.struct(
            F.col("label").alias("label"), p.alias("start"))))).alias("places"),
        F.array_sort(F.collect_set(F.when(F.col("_words").isNotNull(), F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("containment").alias("score"))
    return (documents.select("doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words"))
            .join(by_document, "doc_id", "left"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all documents, with the phrases' number and extent."""
    starts = F.transform("places", lambda x: x["start"].cast("long"))
    joined = lambda labels: F.coalesce(F.array_join(labels, ","), F.lit("")).alias(labels)
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
