import sys

from feedlake.cli import main

sys.exit(main())
