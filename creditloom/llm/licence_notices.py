"""Standard licence notice texts, grouped by licence family."""

NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Distributed under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
        "International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "Licensed under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Examples of the unknown class that share vocabulary with the notices but name no known licence.
HARD_NEGATIVES = (
    "Licensed under the terms of a separate agreement.",
    "This work is released under a custom license, version 1.0.",
    "The premises are licensed under the local act.",
    "A general license is available to the public.",
    "The Apache web server was upgraded to version 2.0.",
    "The study was released by a laboratory at MIT.",
    "All seats are reserved, and all rights of way remain.",
    "The commons were a creative place to work.",
    "Copying this file requires permission to read the source.",
    "SPDX-License-Identifier: NOASSERTION",
)
