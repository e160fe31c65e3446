"""End-to-end CLI tests that run commands on literal input files and check the output files."""

from pathlib import Path

import pytest

from snpwinnow.cli import main
from tests.support import lines_of, lines_of_parts, collect_sorted_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def _write(folder: Path, files: dict[str, str]) -> list[str]:
    for name, text in files.items():
        (folder / name).write_text(text)
    return [str(folder / name) for name in files]


@pytest.fixture
def genotypes(tmp_path):
    calls = ["A A", "A G", "G G"] * 20
    ped = "".join(
        f"f s{n:02d} 0 0 1 -9 {call} {call}\n" for n, call in enumerate(calls)
    )
    _write(
        tmp_path, {"mapped_chr1.ped": ped, "mapped_chr1.map": "1 tag 10\n1 member 20\n"}
    )
    return ["--genotypes", str(tmp_path)]


@pytest.fixture
def tables(tmp_path):
    rows = {
        "snp_catalog": [
            ("tag", "chr1", 10, 10, "A", "G", 1),
            ("member", "chr1", 20, 20, "A", "G", 1),
        ],
        "transcripts": [
            (
                "T",
                gene,
                "chr1",
                "+",
                start,
                end,
                start,
                end,
                [{"exon_start": start, "exon_end": end}],
            )
            for gene, start, end in [("G", 0, 15), ("H", 15, 30)]
        ],
        "ontology_terms": [("t", "Heart growth")],
        "gene_terms": [("t", "1", "G")],
    }
    return ["--tables", write_tables(tmp_path / "tables", rows)]


def test_workflow(tmp_path, genotypes, tables):
    main(
        [
            "workflow",
            "--keyword",
            "heart",
            *genotypes,
            *tables,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert lines_of(tmp_path / "out" / "dosages.epiq")[1:] == ["tag" + "\t0\t1\t2" * 20]


def test_stages_run_individually(spark, tmp_path, genotypes, tables):
    main(["validate", *genotypes, "--output", str(tmp_path / "lines")])
    assert spark.read.parquet(str(tmp_path / "lines" / "clean")).count() == 60
    main(
        [
            "genes",
            "--keyword",
            "heart",
            *tables,
            "--output",
            str(tmp_path / "genes.txt"),
        ]
    )
    assert lines_of(tmp_path / "genes.txt")[1:] == ["1\tG"]
    main(["blocks", *genotypes, "--output", str(tmp_path / "blocks")])
    assert lines_of(tmp_path / "blocks" / "chr1Blocks.blocks") == ["* tag member"]
    main(
        [
            "annotate",
            "--blocks",
            str(tmp_path / "blocks"),
            *tables,
            "--output",
            str(tmp_path / "tags"),
        ]
    )
    assert lines_of(tmp_path / "tags" / "snpchr1.variant_function") == [
        "exonic\tG\tchr1\t10\t10\tA\tG\ttag"
    ]


def test_matrices_and_expand(tmp_path, genotypes, tables):
    def read_variant_ids(path: Path) -> list[str]:
        return [line.split("\t")[0] for line in lines_of(path)[1:]]

    main(
        [
            "matrices",
            "--keywords",
            "heart",
            "lung",
            *genotypes,
            *tables,
            "--output",
            str(tmp_path / "each"),
        ]
    )
    assert (
        read_variant_ids(tmp_path / "each" / "heart.epiq"),
        read_variant_ids(tmp_path / "each" / "lung.epiq"),
    ) == (["tag"], [])
    layer, diseases, links = _write(
        tmp_path,
        {"a.gr": "G H\n", "d.gr": "", "links.txt": "hgnc_symbol\tmim_morbid\n"},
    )
    network_args = ["--layer", "a", layer, "--diseases", diseases, "--links", links]
    main(
        [
            "expand",
            "--keyword",
            "heart",
            *genotypes,
            *tables,
            *network_args,
            "--output",
            str(tmp_path / "wider"),
        ]
    )
    assert read_variant_ids(tmp_path / "wider" / "dosages.epiq") == ["member", "tag"]


@pytest.mark.parametrize(
    ("layout", "read"), [([], lines_of), (["--in-parts"], lines_of_parts)]
)
def test_matrix(tmp_path, layout, read):
    files = {
        "g9.txt": "f s1 0 0 1 -9 G A C C\nf s2 0 0 1 -9 A G C T\n",
        "g10.txt": "f s2 0 0 1 -9 T T\nf s3 0 0 1 -9 0 0\n",
        "mapped_9.map": "9 rs1 10\n9 rs2 20\n",
        "mapped_10.map": "10 rs3 0.5 30\n",
        "snp9.avinput": "chr9\t10\t10\tA\tG\trs1\nchr9\t20\t20\tC\tT\trs2\n",
        "snp10.avinput": "chr10\t30\t30\tC\tT\trs3\n",
        "snp9.variant_function": "exonic\tGA\tchr9\t10\t10\tA\tG\trs1\nintronic\tGA\tchr9\t20\t20\tC\tT\trs2\n",
        "snp10.variant_function": "exonic\tGA\tchr10\t30\t30\tC\tT\trs3\n",
        "selectedGenes.txt": "chromosome_name\texternal_gene_name\n9\tGA\n",
    }
    _write(tmp_path, files)
    input_args = [
        "--genotypes",
        str(tmp_path),
        "--shards",
        "9",
        "10",
        "--ped-names",
        "g",
        ".txt",
    ]
    main(["matrix", *input_args, "--name", "test", *layout])
    assert read(tmp_path / "test.epiq") == [
        "headerLine\ts2\ts3",
        "rs1\t1\t",
        "rs3\t2\t0",
    ]


def test_tidy(spark, tmp_path):
    # The malformed lines are synthetic test data.
    ped = "f s1 0 0 1 -9 A A C C\n\tf\ts1  0 0 1 -9\tA\tG 0 0 \nf s2 0 0 1 -9 A\njunk\n"
    _write(tmp_path, {"mapped_a.ped": ped, "mapped_a.map": "1  rs1\t10\n1 . 20\n"})
    main(["tidy", "--genotypes", str(tmp_path), "--output", str(tmp_path / "out")])
    assert lines_of(tmp_path / "out" / "mapped_a.ped") == ["f s1 0 0 1 -9 A G 0 0"]
    assert lines_of(tmp_path / "out" / "mapped_a.map") == ["1\trs1\t10", "1\t.\t20"]
    assert "s1\t1\t1\t0\t1\t0\t1\t1.0" in lines_of_parts(tmp_path / "out" / "samples")
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "shard", "line_no", "status") == [
        ("a", 2, "short"),
        ("a", 3, "short"),
    ]


def test_network_and_rank(tmp_path):
    files = {
        "a.gr": "A B\n",
        "b.gr": "B C\n",
        "diseases.gr": "1 2\n",
        "links.txt": "hgnc_symbol\tmim_morbid\nA\t1\n",
        "seeds.txt": "2\n",
        "parameters.txt": "name\tvalue\nr\t.9\ndelta\t.5\ntau\t1,1\nk\t2\nlambda\t.5\neta\t.5\n",
    }
    layer_a, layer_b, diseases, links, seeds, parameters = _write(tmp_path, files)
    input_args = [
        "--layer",
        "a",
        layer_a,
        "--layer",
        "b",
        layer_b,
        "--diseases",
        diseases,
        "--links",
        links,
    ]
    main(["network", *input_args, "--output", str(tmp_path / "network")])
    assert "HGNC_Symbol\tB\tHGNC_Symbol;B;No HGNC found" in lines_of_parts(
        tmp_path / "network" / "link_report"
    )
    main(
        [
            "rank",
            *input_args,
            "--seeds",
            seeds,
            "--parameters",
            parameters,
            "--output",
            str(tmp_path / "ranks"),
        ]
    )
    assert [
        line.split("\t")[1] for line in lines_of_parts(tmp_path / "ranks" / "ranking")
    ] == ["gene", "A", "B"]


def test_evaluate(tmp_path):
    files = {
        "study.epiq": "HeaderLine\ta\tb\tc\td\nv1\t0\t0\t2\t2\nv2\t0\t2\t0\t2\n",
        "study.pheno": "x\td\tc\tb\ta\nrep\t1\t1\t0\t0\n",
    }
    input_args = [
        "--study",
        *_write(tmp_path, files),
        "--additive",
        "v1",
        "--epistatic",
        "v2",
    ]
    main(
        [
            "evaluate",
            "--selector",
            "relieff",
            *input_args,
            "--output",
            str(tmp_path / "rates"),
        ]
    )
    assert lines_of_parts(tmp_path / "rates") == [
        "study_id\tn_traits\ttpr_add\ttpr_epi\tfpr",
        "1\t1\t1.0\t0.0\t0.0",
    ]


def test_compare(tmp_path):
    matrix = "x\ta\tb\tc\td\nv1\t0\t0\t2\t2\nv2\t0\t2\t0\t2\n"
    phenotypes = "x\td\tc\tb\ta\nrep\t1\t1\t0\t0\n"
    files = {
        "study_7.epiq": matrix,
        "study_7.pheno": phenotypes,
        "study_8.epiq": matrix,
        "study_9.pheno": phenotypes,
    }
    _write(
        tmp_path,
        {**files, "study_10.epiq": matrix, "study_10.pheno": "x\tstranger\nrep\t1\n"},
    )
    main(
        [
            "compare",
            "--studies",
            str(tmp_path),
            "--additive",
            "v1",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "7\trep\trelieff\t4\tv1\t1.0\t0.0\t0.0" in lines_of_parts(
        tmp_path / "out" / "picks"
    )
    assert "7\tforest\t1\t1.0\t0.0\t0.0" in lines_of_parts(
        tmp_path / "out" / "mean_rates"
    )
    expected_skipped = {
        "study_id\treason",
        "8\tno_phenotypes",
        "9\tno_matrix",
        "10\tno_fit",
    }
    assert set(lines_of_parts(tmp_path / "out" / "skipped_studies")) == expected_skipped
