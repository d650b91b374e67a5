"""Common licence phrases and notice templates used for licence detection."""

# Phrases that identify a licence when matched as an exact word sequence.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU and Creative Commons licence variants, and the notice formats for each family.
_GNU_LICENSE_IDS = {
    ("General", "2"): "gpl-2",
    ("General", "3"): "gpl-3",
    ("Lesser General", "2.1"): "lgpl-2.1",
    ("Lesser General", "3"): "lgpl-3",
    ("Affero General", "3"): "agpl-3",
}
_GNU_NOTICE_FORMATS = (
    "GNU {} Public License, version {}",
    "GNU {} Public License as published by the Free Software Foundation, either version {} of",
)
_CC_LICENSE_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
}
_CC_NOTICE_FORMATS = (
    "CC {short} 4.0",
    "CC {short} 3.0",
    "Creative Commons {long} License",
    "Creative Commons {long} 4.0",
    "Creative Commons {long} 3.0",
)

# Short notices, and the opening sentences of standard licence headers.
LICENSE_TEMPLATES = {
    "Released under the MIT License.": "mit",
    "Licensed under the MIT License.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    **{
        notice_format.format(*name_and_version): label
        for name_and_version, label in _GNU_LICENSE_IDS.items()
        for notice_format in _GNU_NOTICE_FORMATS
    },
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies.": "isc",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    **{
        notice_format.format(
            short=short_name, long=long_name
        ): f"cc-{short_name.lower()}"
        for short_name, long_name in _CC_LICENSE_NAMES.items()
        for notice_format in _CC_NOTICE_FORMATS
    },
    "CC0 1.0 Universal": "cc0",
    "All rights reserved.": "all-rights-reserved",
}
