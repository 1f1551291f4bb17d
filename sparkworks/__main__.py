import sys

from sparkworks.cli import main

sys.exit(main())
