"""Reading and writing jobscope's tables."""
