"""Generators for small input tables that cover edge cases. All names, genotypes and malformed lines are synthetic."""

from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import make_ped_line

SAMPLES = [
    "CTRL",
    "Ärzt",
    "s-1",
    "\U0001f9ec",
    "Ａ",
    *(f"S{number}" for number in range(65)),
]
GENES = [
    "HUB",
    "A_1",
    "A",
    "b-2",
    "Ünï",
    "100",
    *(f"G{number}" for number in range(24)),
]
DISEASES = ["100", "0100", "9", *(str(200 + number) for number in range(9))]

# Shard name -> (chromosome, start position, variant count, typical variant spacing).
_SHARDS = {
    "chr1_a": ("1", 1, 50, 30_000),
    "chr1 b%20+": ("1", 1_400_000, 40, 25_000),
    "Chr2/é": ("2", 6_000_000_000, 45, 2_000),
    "_unmeasured": ("3", 5_000, 4, 10_000),
    "z=last": ("3", 90_000, 1, 1),
}
_FIRST_DAY = datetime(2025, 2, 5, tzinfo=UTC)


def _generate_map_lines(rng: Random) -> list[tuple]:
    lines = []
    for shard, (chrom, pos, n_variants, spacing) in _SHARDS.items():
        for variant_idx in range(n_variants):
            pos += rng.choice([0, spacing, spacing, rng.randrange(2 * spacing)])
            duplicate_id = rng.choice(lines)[3] if lines else None
            variant_id = rng.choices(
                [f"rs{len(lines)}", None, duplicate_id], [18, 1, 1]
            )[0]
            map_pos = rng.choices([pos, 0, pos + 3 * spacing], [20, 1, 1])[0]
            lines.append(
                (
                    shard,
                    2 * variant_idx + 3,
                    chrom,
                    variant_id,
                    1e-5 * variant_idx if chrom == "2" else None,
                    map_pos,
                )
            )
    return lines


def _generate_ped_lines(rng: Random) -> list[tuple]:
    lines = [
        make_ped_line("unmapped", 0, "S1", "A A"),
        make_ped_line("unmapped", 1, "stranger", ""),
    ]
    for shard, (_, _, n_variants, _) in _SHARDS.items():
        if shard == "_unmeasured":
            continue
        alleles = rng.choices(
            [("A", "G"), ("C", "T"), ("ACG", "00"), ("é", "D")],
            [20, 20, 1, 1],
            k=n_variants,
        )
        recombination_rates = [
            rng.choice([0, 0, 0, 0.02, 0.1, 1]) for _ in range(n_variants)
        ]

        def generate_haplotype() -> list[str]:
            random_draw, haplotype = rng.random(), []
            for variant_idx in range(n_variants):
                random_draw = (
                    rng.random()
                    if rng.random() < recombination_rates[variant_idx]
                    else random_draw
                )
                allele = alleles[variant_idx][
                    random_draw < (0.4, 0.4, 0.3, 0.5, 0.4, 0.02, 0.4)[variant_idx % 7]
                ]
                haplotype.append(
                    "0"
                    if variant_idx == 11
                    else rng.choices([allele, "0", "N"], [2000, 30, 1])[0]
                )
            return haplotype

        shard_samples = [sample for sample in SAMPLES if rng.random() < 0.93]
        for line_no, sample in enumerate(
            shard_samples + rng.choices(["CTRL", "CTRL", "S1", "S2"], k=30)
        ):
            valid_text = " ".join(
                allele
                for call in zip(generate_haplotype(), generate_haplotype())
                for allele in call
            )
            text_options = [
                valid_text,
                f" {valid_text} ",
                valid_text.replace(" ", "   ", 3),
                valid_text[:-2],
                f"{valid_text} A A",
                "",
                None,
            ]
            typed_at = rng.choice(
                [None, *[_FIRST_DAY + timedelta(hours=6 * rng.randrange(40))] * 9]
            )
            lines.append(
                make_ped_line(
                    shard,
                    line_no,
                    sample,
                    rng.choices(text_options, [60, 4, 4, 1, 1, 1, 1])[0],
                    typed_at,
                )
            )
    return lines


def _transcripts(rng: Random, map_lines: list[tuple]) -> list[tuple]:
    rows = []
    loci = [(line[2], line[5]) for line in map_lines if line[5] > 9000]
    for i, (chrom, pos) in enumerate(rng.choices(loci, k=110)):
        start = pos - rng.choice(
            [
                -1000,
                -999,
                0,
                1,
                50,
                51,
                150,
                150,
                150,
                150,
                200,
                202,
                203,
                500,
                890,
                1900,
            ]
        )
        end = start + rng.choice([900, 900, 900, 150_000])
        exons = [
            {"exon_start": start + offset, "exon_end": start + offset + 200}
            for offset in (0, 400, 700)
        ]
        cds_range = (start + 50, start + 850) if rng.random() < 0.85 else (end, end)
        for gene in rng.sample(GENES, rng.choice([1, 1, 1, 2])):
            rows.append(
                (
                    f"T{i % 90}",
                    gene,
                    f"chr{chrom}",
                    rng.choice("+-"),
                    start,
                    end,
                    *cds_range,
                    exons,
                )
            )
    return [*rows, ("T0", "A", "chr1_alt", "+", 100, 5000, 100, 5000, [])]


def _generate_catalog(rng: Random, map_lines: list[tuple]) -> list[tuple]:
    sites = [
        (line[3], f"chr{line[2]}", max(line[5], 1))
        for line in map_lines
        if line[3] and rng.random() < 0.93
    ]
    for i in range(120):
        chrom = rng.choice(["chr1", "chr1", "chr2", "chr1_alt", "chrUn", "1"])
        sites.append(
            (rng.choice([f"rs{i}", f"other{i}"]), chrom, rng.randrange(1, 9_000_000))
        )
    return [
        (
            variant_id,
            chrom,
            pos,
            pos,
            rng.choice("AC"),
            alt,
            rng.choice([130, 137, 138]),
        )
        for variant_id, chrom, pos in sites
        for alt in rng.choices(
            ["G", "T", "ACG", "-", None], [8, 8, 1, 1, 1], k=rng.choice([1, 1, 2])
        )
    ]


def _generate_ontology(rng: Random) -> dict[str, list[tuple]]:
    terms = [
        ("t1", "AUTOIMMUNE response ", None, None),
        ("t2", "immunity", "lipid droplets in the immune synapse", []),
        ("t3", "DNA-repair", "İmmune", [None, "dna REPAIR"]),
        ("t4", "other", "immüne ſynapse", ["imm", "une"]),
    ]
    gene_terms = [
        (
            rng.choice(["t1", "t2", "t3", "t4", "retired"]),
            rng.choice(["1", "PATCH"]),
            gene,
            None,
        )
        for gene in rng.choices([*GENES, "hub", "", None], k=50)
    ]
    return {"ontology_terms": terms, "gene_terms": gene_terms}


def _generate_network(rng: Random, map_lines: list[tuple]) -> dict[str, list[tuple]]:
    layers = ["ppi", "pathway", "coexpression"]
    edges = [
        (
            rng.choice(layers),
            rng.choice(["HUB", *rng.sample(GENES, 2)]),
            rng.choice(GENES),
        )
        for _ in range(90)
    ]
    edges += [
        ("disease", rng.choice(DISEASES), rng.choice(DISEASES)) for _ in range(14)
    ]
    edges += [("ppi", f"chain{i}", f"chain{i + 1}") for i in range(14)]
    edges += [
        ("pathway", "loop", "loop"),
        ("disease", "7", "7"),
        ("disease", "8", "8"),
        ("other", "A", "stray"),
    ]
    gene_diseases = [
        (rng.choice([*GENES, "lost", "", None]), rng.choice([*DISEASES, "404", None]))
        for _ in range(40)
    ]
    variant_ids = [line[3] or "unmeasured" for line in map_lines]
    probabilities = [0.2, 0.9, 1.0, 0.0, 1.5, None, float("nan")]
    uniform_tau = [1.0, 1.0, 1.0]
    runs = [
        (1, ["A", "100", "A", " A", None], 0.7, 0.5, uniform_tau, 20, 0.5, 0.5),
        (2, ["chain0"], 0.8, 0.3, [2.0, 1.0, 0.0], 1000, 0.5, 1.0),
        (3, ["7", "8", "G3"], 0.75, 1.0, uniform_tau, 5, 1.0, 0.8),
        (4, ["HUB", "loop", "9"], 0.9, 0.0, [0.5, 1.0, 1.5], 7, 0.0, 0.0),
        (-5, ["G1", "G2"], 1.0, 0.5, uniform_tau, 1, 0.5, 0.5),
        (6, ["stray"], 0.7, 0.5, uniform_tau, 20, 0.5, 0.5),
        (7, ["A"], float("nan"), 0.5, uniform_tau, 20, 0.5, 0.5),
        (8, ["A"], 0.7, 0.5, [1.0, None, 1.0], 20, 0.5, 0.5),
        (9, ["A"], 0.7, 0.5, [1.0, float("inf"), 1.0], 20, 0.5, 0.5),
        (10, None, 0.0, 0.5, None, None, 0.5, 0.5),
    ]
    return {
        "network_edges": edges,
        "gene_diseases": [*gene_diseases, ("A", "8")],
        "variant_contacts": [
            (
                rng.choice(variant_ids),
                rng.choice(variant_ids),
                rng.choice(probabilities),
            )
            for _ in range(400)
        ],
        "walk_runs": runs,
    }


def _generate_studies(rng: Random) -> dict[str, list[tuple]]:
    matrix_lines = [(8, 0, "no samples"), (8, 1, "snp156"), (9, 0, "x\tonly\theader")]
    phenotype_lines = [
        (7, 0, "x\tP1"),
        (7, 1, "rep1\t1"),
        (9, 0, "x\tonly"),
        (9, 1, "rep1\t1"),
    ]
    variants = [
        "snp156",
        "snp615",
        "snp420",
        "snp583",
        "HeaderLine",
        "",
        "sñp",
        *(f"snp{n}" for n in range(24)),
    ]
    for study_id, n_samples in {1: 260, 2: 25, 5_000_000_000: 40, 4: 1, 5: 12}.items():
        samples = (
            rng.sample([f"P{i}" for i in range(n_samples)], n_samples)
            + ["P0", "", "Ü"][: n_samples // 8]
        )
        dosages = {name: rng.choices("012", k=len(samples)) for name in variants}
        dosages |= {
            "snp0": ["1"] * len(samples),
            "snp1": ["NA"] * len(samples),
            "snp2": dosages["snp3"],
        }
        lines = ["\t".join(["HeaderLine", *samples]), "snp156\t1\t2"]
        for name in [*rng.sample(variants, len(variants) - study_id % 2), "snp615"]:
            cell_options = (
                [cell, f"{cell}.0", "", "-9", "1.00", " 1", "3"]
                for cell in dosages[name]
            )
            lines.append(
                "\t".join(
                    [
                        name,
                        *(
                            rng.choices(options, [120, 9, 1, 1, 1, 1, 1])[0]
                            for options in cell_options
                        ),
                    ]
                )
            )
        matrix_lines += [(study_id, 5 + 3 * i, line) for i, line in enumerate(lines)]

        def simulate_trait(sample_idx: int) -> float:
            a, b, c, d = (int(dosages[name][sample_idx]) for name in variants[:4])
            return a + b + c * d + rng.gauss(0, 0.3)

        sample_indices = rng.sample(
            range(len(samples)), len(samples) - n_samples // 10
        ) + [0]
        trait_generators = {
            "rep1": lambda sample_idx: repr(simulate_trait(sample_idx)),
            "rep2": lambda sample_idx: f"{simulate_trait(sample_idx):+.3E}",
            "status": lambda sample_idx: str(int(simulate_trait(sample_idx) > 3)),
            "flat": lambda sample_idx: "0.1",
        }
        lines = [
            "\t".join(
                [
                    "rep1",
                    *(samples[sample_idx] for sample_idx in sample_indices),
                    "unknown",
                ]
            ),
            "rep2\t1",
        ]
        for name in [*trait_generators, "rep1"]:
            edge_cases = ["", "NaN", "1e999", "1d", " 1", "0x1"] + (
                ["1.", ".5"] if name == "rep1" else []
            )
            cells = (
                (
                    trait_generators[name](sample_idx)
                    if rng.random() < 0.95
                    else rng.choice(edge_cases)
                )
                for sample_idx in sample_indices
            )
            lines.append("\t".join([name, *cells, "1"]))
        if study_id != 5:
            phenotype_lines += [
                (study_id, line_no, line) for line_no, line in enumerate(lines)
            ]
    return {"matrix_lines": matrix_lines, "phenotype_lines": phenotype_lines}


def _generate_gene_details(
    rng: Random, transcripts: list[tuple]
) -> dict[str, list[tuple]]:
    transcript_keys = sorted({(row[0], row[2]) for row in transcripts})
    random_bases = (
        "".join(rng.choices("ACGTaN", [9, 9, 9, 9, 2, 1], k=500))
        for _ in transcript_keys
    )
    sequences = [
        (*key, rng.choice([bases] * 8 + [bases[1:], None]))
        for key, bases in zip(transcript_keys[3:], random_bases)
    ]
    elements = [
        (
            i // 2,
            row[2],
            row[4],
            row[4] + length,
            rng.choice(["enhancer", "silencer", None]),
            gene,
        )
        for i, (row, length) in enumerate(
            zip(transcripts, rng.choices([0, 1, 150, 90_000], k=80))
        )
        for gene in rng.choices([*GENES, "hub", "", None], k=2)
    ]
    return {
        "coding_sequences": sequences + sequences[::9],
        "regulatory_elements": elements + elements[::9],
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, shuffled and including some duplicates."""
    rng = Random(seed)
    map_lines = _generate_map_lines(rng)
    tables = {
        "map_lines": map_lines,
        "ped_lines": _generate_ped_lines(rng),
        "transcripts": _transcripts(rng, map_lines),
        "snp_catalog": _generate_catalog(rng, map_lines),
        **_generate_ontology(rng),
        **_generate_network(rng, map_lines),
        **_generate_studies(rng),
    }
    for name, rows in tables.items():
        if name not in ("ontology_terms", "walk_runs"):
            rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return tables | _generate_gene_details(rng, tables["transcripts"])
