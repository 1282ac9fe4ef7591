"""Find licence notices in documents by comparing passages with licence templates.

Passages and templates are normalised and compared by the Dice coefficient
over their sets of word bigrams. For a passage of n bigrams and a threshold
t, only templates with n*t/(2-t) to n*(2-t)/t bigrams can reach t, so size
alone rules out most comparisons.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pundi.llm.batches import read_table

#: Sentences of licence texts and usual notices by SPDX identifier; a document names its licence in sentences like these.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.",
                   "You may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "This software is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."],
    "LGPL-2.1": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:", "Released under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "All-rights-reserved": ["All rights reserved."],
}
SENTENCE_END = r"(?<=[.!?])\s+"
#: A line without letters and digits, such as an empty line in a comment, ends a paragraph.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"


def normal_bigrams(passage: str) -> list[str]:
    """Distinct bigrams of lower-cased words; a single word stands for itself. Same rule as ``bigrams``."""
    words = re.findall(r"[^\W_]+", passage.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])}) or words


def bigrams(passage: Column) -> Column:
    """Distinct bigrams of the normalised passage."""
    words = F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) < 2, w).otherwise(F.array_distinct(F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b)))))[0]


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES, min_dice: float = 0.8) -> DataFrame:
    """The best licence match of every row: ``doc_id``, ``licence``, ``dice``, ``notice``.

    The text is cut into sentences, both within its lines and across the
    lines of a paragraph, as notices in source files are wrapped. Each is
    compared with every template its size allows. The most similar one is returned, the first name in
    alphabetical order on ties. Documents without a match of at least
    ``min_dice``, and null or empty texts, have null in the other columns.
    Repeated rows match alike, null ids are kept, other columns are ignored
    and an empty table gives no rows.
    """
    known = [(name, normal_bigrams(text)) for name, texts in sorted(templates.items()) for text in texts]
    sizes = [len(grams) for _, grams in known]
    least = min(sizes) * min_dice / (2 - min_dice)
    most = max(sizes) * (2 - min_dice) / min_dice
    anywhere = F.array(*(F.lit(gram) for gram in sorted({gram for _, grams in known for gram in grams})))

    def best(passage: Column) -> Column:
        found, n = passage["grams"], F.size(passage["grams"])
        matches = []
        for name, grams in known:
            dice = 2 * F.size(F.array_intersect(found, F.array(*map(F.lit, grams)))) / (n + len(grams))
            fits = n.between(len(grams) * min_dice / (2 - min_dice), len(grams) * (2 - min_dice) / min_dice)
            matches.append(F.when(fits, F.when(dice >= min_dice, F.struct(
                (-dice).alias("order"), F.lit(name).alias("licence"), passage["text"].alias("notice")))))
        return F.least(*matches)

    text = F.coalesce(F.col(text_column), F.lit(""))
    wrapped = F.filter(F.split(text, f"{PARAGRAPH_END}|{SENTENCE_END}"), lambda passage: passage.contains("\n"))
    passages = F.concat(F.split(text, rf"\n|{SENTENCE_END}"), wrapped)
    sized = F.transform(passages, lambda text: F.struct(text.alias("text"), bigrams(text).alias("grams")))
    candidates = F.filter(sized, lambda p: F.size(p["grams"]).between(least, most)
                          & F.arrays_overlap(p["grams"], anywhere))
    matched = F.array_min(F.transform(candidates, best))
    return docs.select(F.col(id_column).alias("doc_id"), matched.alias("match")).select(
        "doc_id", F.col("match.licence").alias("licence"), (-F.col("match.order")).alias("dice"),
        F.col("match.notice").alias("notice"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence named in every document, with its notice and similarity; null where there is none."""
    return find_licences(read_table(spark, folder, "documents"))
