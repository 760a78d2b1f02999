import sys

from forumkit.cli import main

sys.exit(main())
