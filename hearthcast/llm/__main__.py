from hearthcast.cli import main
from hearthcast.jobs import jobs_of
from hearthcast.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_of(jobs))
