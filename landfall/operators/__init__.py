"""DataFrame operators of a landing run: fetch, unpack, key, order, write, total."""
