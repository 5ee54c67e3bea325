from corpuslab.cli import main
from corpuslab.llm.jobs import _assign_fold

if __name__ == "__main__":
    raise SystemExit(main(commands=_assign_fold))
