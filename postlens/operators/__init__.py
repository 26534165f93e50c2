"""DataFrame transforms that take messages from import to stored results."""
