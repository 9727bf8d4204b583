import sys

from itemflow.cli import main

sys.exit(main())
