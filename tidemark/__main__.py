"""`python -m tidemark`: see `tidemark.cli`."""

import sys

from tidemark.cli import main

sys.exit(main())
