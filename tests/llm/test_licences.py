from revlife.llm.licences import RULES, SENTENCES, UNLISTED, find_licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software, to deal in it without restriction: The above copyright notice and this permission
 * notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
# Redistributions of source code must retain the above copyright notice. Redistributions in binary form must
# reproduce the above copyright notice."""
GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License
as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.
It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; see the GNU {} Public License for more details."""
CASES = {
    GNU.format("General", ";", "2", "General"): ["GPL-2.0"],
    GNU.format("General", ",", "3", "General"): ["GPL-3.0"],
    GNU.format("Lesser General", ";", "2.1", "Lesser General"): ["LGPL-2.1"],
    GNU.format("Lesser General", ";", "3", "Lesser General"): ["LGPL-3.0"],
    GNU.format("Affero General", ";", "3", "Affero General"): ["AGPL-3.0"],
    "Use it under the terms of the GNU General Public License as published by the Free Software Foundation.": ["unlisted"],
    "You may share it under the terms of version 2 of the GNU General Public License.": ["GPL-2.0"],
    "This project is MIT licensed.": ["MIT"],
    "Author: Ada\nLicense: MIT": ["MIT"],
    "LICENSE: Apache-2.0": ["Apache-2.0"],
    "License: see below": [],
    "This is not licensed under the GPL v3.": [],
    "It isn't released under the GPL v3 but under the MIT License": ["MIT"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it.": ["Zlib"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "A line before.\nThis work is licensed under the GNU General Public License, version 3.\nOne after": ["GPL-3.0"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Released under the MIT License. Parts are released under the MIT license": ["MIT"],
    MIT: ["MIT"],
    BSD: ["BSD-2-Clause"],
    BSD + " Neither the name of the owner nor its contributors may be used to endorse or promote products.": ["BSD-3-Clause"],
    MIT + "\n\n" + BSD + " Licensed under the Mozilla Public License, v. 2.0": ["BSD-2-Clause", "MIT", "MPL-2.0"],
    "Released under the Old Harbour License.": ["unlisted"],
    "It is released under the MIT License and the GPL v2.": ["GPL-2.0", "MIT"],
    "Released under the GPL v2 and the MIT License": ["GPL-2.0", "MIT"],
    "Licensed under either of Apache License, Version 2.0 or MIT license": ["Apache-2.0", "MIT"],
    "Under the GNU Lesser General Public License, version 3, and the GNU General Public License, version 2": ["GPL-2.0", "LGPL-3.0"],
    "// SPDX-License-Identifier: MIT\nimport os": ["MIT"],
    "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR CC-BY-NC-4.0) AND Zlib. More": ["CC-BY-NC", "GPL-2.0", "Zlib"],
    "released into the public\ndomain": ["public-domain"],
    "The pictures are CC_BY 4.0": ["CC-BY"],
    "She has a driving licence and asked for permission.": [],
    "The software is sold as is.": [],
    "": [],
    None: [],
    "long text " * 100_000 + ". Licensed under CC BY-SA": ["CC-BY-SA"],
}


def test_known_texts(spark):
    df = spark.createDataFrame([(i, t, ["x"]) for i, t in enumerate(CASES)] + [(None, MIT, None)], "doc_id int, text string, licences array<string>").repartition(3)
    found = {r.doc_id: r.licences for r in find_licences(df).collect()}
    assert found == dict(enumerate(CASES.values())) | {None: ["MIT"]}
    assert find_licences(df.limit(0)).collect() == []


def test_every_rule_uses_known_sentences():
    assert {s for _, sequence in RULES for s in sequence} <= {name for name, _ in [*SENTENCES, UNLISTED]}
