"""Labels of license statements with versions, and of the license texts themselves."""

from storeledger.llm import licenses

STATEMENTS = {
    "licensed under the GNU General Public License version 2": "gpl-2",
    "Apache License, Version 1.1": "apache-1",
    "Apache License, Version 2.0": "apache-2",
    "Mozilla Public License 1.1": "mpl-1",
    "the Mozilla Public License": "mpl-2",
    "GNU Lesser General Public License version 3": "lgpl-3",
    "GNU Lesser General Public License, version 2.1": "lgpl-2",
    "GNU Affero General Public License": "agpl-3",
    "under version 2 of the GNU General Public License": "gpl-2",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version": "gpl-2",
    "licensed under the GNU General Public License version 3": "gpl-3",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
    "License: LGPLv3": "lgpl-3",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
}


def test_versions_and_texts(spark):
    df = spark.createDataFrame(list(enumerate(STATEMENTS)), "doc_id long, text string")
    places = df.select("doc_id", licenses.keyword_places().alias("places"))
    got = {text: set() for text in STATEMENTS}
    for row in licenses.detections(places, ["doc_id"]).collect():
        got[list(STATEMENTS)[row.doc_id]].add(row.label)
    assert got == {text: {label} for text, label in STATEMENTS.items()}
