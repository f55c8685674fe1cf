"""Jobs: the operators composed over the shop's tables, one function per report or step."""
