"""Standard notice templates and phrases for detecting common licences."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.schemas import TEXT, build_schema
from assaylake.sources.frames import create_local_df

# Phrase-to-label mapping. A phrase matches wherever its words appear consecutively.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, family, text) for the standard notices and grant clauses of public licences.
NOTICES = [
    ("all-rights-reserved", None, "All rights reserved."),
    ("mit", None, "under the MIT License"),
    ("mit", None, "under the terms of the MIT License"),
    (
        "mit",
        None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("apache-2", None, "Apache License, Version 2.0"),
    ("apache-2", None, "apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        None,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    (
        "isc",
        None,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl-2",
        None,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("mpl-2", None, "Mozilla Public License Version 2.0"),
    ("mpl-1.1", None, "Mozilla Public License Version 1.1"),
    ("epl", None, "under the terms of the Eclipse Public License"),
    ("gfdl", None, "terms of the GNU Free Documentation License"),
    (
        "unlicense",
        None,
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", None, "CC0 1.0"),
    ("cc0", None, "creativecommons.org/publicdomain/zero"),
]

# GNU licence (name, version) by label. The notices are otherwise identical.
GNU_LICENSES = {
    "gpl-1": ("General Public License", "1"),
    "gpl-2": ("General Public License", "2"),
    "gpl-3": ("General Public License", "3"),
    "lgpl-2": ("Library General Public License", "2"),
    "lgpl-2.1": ("Lesser General Public License", "2.1"),
    "lgpl-3": ("Lesser General Public License", "3"),
    "agpl-3": ("Affero General Public License", "3"),
}
GNU_NOTICES = (
    "GNU {name}, version {version}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the"
    " Free Software Foundation, either version {version} of the License",
)

# Creative Commons licence names (short to long), versions and notice templates.
CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
CC_NOTICES = (
    "CC {short} {version}",
    "Creative Commons {long} {version}",
    "org/licenses/{short}/{version}",
)

# SPDX identifiers by label.
SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "unlicense": "Unlicense",
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the standard licence notices as a DataFrame with ``label``, ``family`` and ``text`` columns."""
    gnu_rows = [
        (label, "gnu", notice.format(name=name, version=version))
        for label, (name, version) in GNU_LICENSES.items()
        for notice in GNU_NOTICES
    ]
    cc_rows = [
        (
            f"cc-{short_name}",
            "cc",
            notice.format(short=short_name, long=long_name, version=version),
        )
        for short_name, long_name in CC_LICENSES.items()
        for version in CC_VERSIONS
        for notice in CC_NOTICES
    ]
    spdx_rows = [
        (label, None, f"SPDX-License-Identifier: {spdx_id}")
        for label, spdx_id in SPDX_IDENTIFIERS.items()
    ]
    return create_local_df(
        spark,
        NOTICES + gnu_rows + cc_rows + spdx_rows,
        build_schema(label=TEXT, family=TEXT, text=TEXT),
    )
