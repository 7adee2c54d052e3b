"""I/O for reading exports, materializing intermediate tables and publishing outputs."""
