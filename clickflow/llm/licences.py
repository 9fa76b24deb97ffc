"""Find licences in documents by the order of their known sentences.

A text is cut into sentences, which are normalised to lower-case letters and digits.
Sentences that licences are made of have identifiers, and a licence is found where the
identifiers of its rule stand one after another.  A known sentence begins and ends where
the text is cut, but may have cuts inside: wrapped lines often begin like new sentences.
All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and text of sentences that occur in licence notices and licences.
SENTENCES = [
    ("apache-short", "Licensed under the Apache License, Version 2.0."),
    ("apache-notice", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("apache-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0."),
    ("apache-as-is", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'),
    ("mit-short", "Released under the MIT License."),
    ("mit-short", "Licensed under the MIT License."),
    ("mit-grant", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("mit-condition", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("mit-as-is", 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'),
    ("gpl3-short", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl3-short", "Licensed under the GNU General Public License, version 3."),
    ("gpl-free", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-hope", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("cc-by-nc-short", "Licensed under CC BY-NC 4.0."),
    ("cc-by-short", "Licensed under CC BY 4.0."),
    ("cc-by-sa-short", "Licensed under CC BY-SA 4.0."),
    ("cc-by-long", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-long", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc-long", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("bsd-use", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd-names", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("spdx-apache", "SPDX-License-Identifier: Apache-2.0"),
    ("spdx-mit", "SPDX-License-Identifier: MIT"),
    ("spdx-gpl3", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("spdx-gpl3", "SPDX-License-Identifier: GPL-3.0-only"),
    ("spdx-bsd3", "SPDX-License-Identifier: BSD-3-Clause"),
]

#: A licence and the sentences that show it, in their order.
RULES = [
    ("Apache-2.0", ["apache-short"]), ("Apache-2.0", ["apache-notice", "apache-copy", "apache-as-is"]), ("Apache-2.0", ["spdx-apache"]),
    ("MIT", ["mit-short"]), ("MIT", ["mit-grant", "mit-condition", "mit-as-is"]), ("MIT", ["spdx-mit"]),
    ("GPL-3.0", ["gpl3-short"]), ("GPL-3.0", ["gpl-free", "gpl-hope"]), ("GPL-3.0", ["spdx-gpl3"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]), ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-4.0", ["cc-by-short"]), ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]), ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"]), ("BSD-3-Clause", ["spdx-bsd3"]),
]

CUT = "/"  # stands between normalised sentences, which have only letters, digits and spaces


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def sentences(text: Column) -> Column:
    """Cut a text after sentence ends and before blank or bulleted lines; a sentence may run over a line's end."""
    return F.split(text, r"(?<=[.!?:])\s+|\s*\n\s*(?=\n|[-*#0-9(/])|\n(?=[A-Z])")


def find_licences(docs: DataFrame) -> DataFrame:
    """The licences of each document: ``doc_id``, ``licences`` and the ``sentence_ids`` found, in order.

    Null and empty texts have no licence; repeated rows are each reported.
    """
    names = {normal(t): n for n, t in SENTENCES}
    known = F.create_map(*[x for text, name in names.items() for x in (F.lit(text), F.lit(name))])
    # longer sentences first, as some begin with a shorter one
    any_known = "|".join(text.replace(" ", f"[ {CUT}]") for text in sorted(names, key=len, reverse=True))
    pieces = F.array_join(F.filter(F.transform(sentences(F.col("text")), normalised), lambda s: s != ""), CUT)
    found = F.regexp_extract_all(pieces, F.lit(f"(?<![^{CUT}])(?:{any_known})(?![^{CUT}])"), F.lit(0))
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(f" {' '.join(ids)} ").alias("ids")) for name, ids in RULES])
    ids = F.transform(found, lambda s: F.try_element_at(known, F.translate(s, CUT, " ")))
    found = docs.select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("sentence_ids"))
    joined = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    matching = F.filter(rules, lambda r: F.contains(joined, r["ids"]))
    return found.select("doc_id", F.sort_array(F.array_distinct(F.transform(matching, lambda r: r["licence"]))).alias("licences"),
                        "sentence_ids")


def normal(sentence: str) -> str:
    """What :func:`normalised` makes of a sentence in this module's list."""
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower()).split())
