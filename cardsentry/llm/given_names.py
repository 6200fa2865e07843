"""Given names by gender and script, and a compact pattern that finds them."""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names that fit several groups stand in the first; words that often begin a sentence are left out.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    """Anna Clara Elena Emma Julia Laura Lucia Maria Sarah Sophie Abigail Ada Adele Adriana Agata Agnes Agnieszka Aicha
    Aisha Alba Alejandra Alessandra Alexandra Alice Alicia Alina Aline Alison Amanda Amber Amelia Amélie Amina Amy Ana
    Anastasia Andrea Angela Angelika Anita Anja Anke Ann Anne Annette Antje Antonia Ariana Astrid Audrey Aurélie Ava
    Ayesha Barbara Beate Beatrice Beatriz Begoña Bettina Bianca Birgit Brenda Bridget Brigitte Camila Camille Carla
    Carmen Carol Carolina Caroline Catherine Cécile Cecilia Céline Chantal Charlotte Chiara Chloe Chloé Christa
    Christina Christine Claire Claudia Concepción Consuelo Corinne Cornelia Cristina Cynthia Dagmar Daniela Danielle
    Deborah Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eileen Elaine Eleanor Elisa Elisabeth Elise
    Elizabeth Elke Ella Ellen Élodie Elsa Emily Emilia Erika Esther Eva Evelyn Fatima Fátima Fiona Florence Franziska
    Françoise Frieda Gabriela Gabriele Geneviève Gertrud Gisela Giulia Gloria Grace Greta Gudrun Guadalupe Hannah Hanna
    Heather Heidi Heike Helen Helena Helene Hélène Helga Ida Ilse Inés Ines Inge Ingrid Irene Irina Iris Irma Isabel
    Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jean Jeanne Jennifer Jessica Joan Joanna Johanna Josefa
    Josephine Joyce Juana Judith Judy Julie Juliette Jutta Karen Karin Karina Katarina Kate Katharina Katherine Kathleen
    Kathryn Katja Katrin Kelly Kerstin Kimberly Kristina Lara Lea Léa Leila Lena Leonie Leticia Lina Linda Lisa Liselotte
    Lola Lorena Louise Lourdes Lucie Lucía Lucy Luisa Luise Lydia Madeleine Magdalena Mandy Manon Manuela Margaret
    Margarete Margarita Margot Marguerite María Marianne Marie Marina Marion Marlene Marta Martha Martina Martine Mary
    Mathilde Megan Melanie Melissa Mercedes Mia Michaela Michelle Mila Miriam Mónica Monica Monika Monique Montserrat
    Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Nora Núria Olga Olivia Pamela Patricia Paula Pauline Petra
    Pilar Priya Rachel Rebecca Regina Renate Rita Rocío Rosa Rosalie Rosemary Ruth Sabine Sabrina Samantha Sandra Sara
    Sharon Sheila Shirley Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Stefanie Stella Stephanie Susan Susana
    Susanne Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Tina Ulrike Ursula Ute Valentina Valérie Vanessa Vera
    Veronica Verónica Véronique Victoria Viktoria Virginie Waltraud Wendy Xenia Ximena Yasmin Yolanda Yvonne Zoe Zoé""",
    """Carlos David Felix James John Lukas Martin Paul Peter Thomas Aaron Abdul Abdullah Adam Adolfo Adrian Adrián Adrien
    Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfonso Alfred Alfredo Ali Álvaro Amir
    André Andreas Andrés Andrew Andrzej Ángel Anthony Antoine Anton Antonio António Armin Arnaud Arnold Arthur Arturo
    Axel Baptiste Bastian Ben Benedikt Benjamin Benoît Bernard Bernd Bernhard Björn Bob Boris Brandon Brian Bruce Bruno
    Bryan Carl Charles Chris Christian Christoph Christophe Christopher Claude Clemens Colin Craig Cristian Damien Dan
    Daniel Dave Dennis Derek Didier Diego Dieter Dietmar Dirk Dominic Dominik Dominique Donald Douglas Dylan Eduardo
    Edward Emil Emilio Emmanuel Enrique Eric Erich Erik Ernst Ernesto Esteban Ethan Étienne Eugen Eugene Fabian Fabien
    Federico Felipe Ferdinand Fernando Filip Florian Francesco Francis Francisco François Frank Franz Fred Frédéric
    Frederick Friedrich Fritz Gabriel Gary Gaspard Geoffrey Georg George Georges Gerald Gérard Gerd Gerhard Gilles
    Giovanni Giuseppe Gonzalo Gordon Graham Gregor Gregory Guido Guillaume Guillermo Günter Günther Gustav Gustavo Guy
    Hans Harald Harold Harry Hassan Hector Héctor Heiko Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Hiroshi
    Holger Horst Howard Hubert Hugo Ian Ibrahim Ignacio Igor Ingo Isaac Ivan Iván Jack Jacob Jacques Jaime Jakob Jamal
    Jan Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesús Jim Jimmy Joachim Joaquín Joe Joel Johann Johannes
    Jonas Jonathan Jordan Jorge Jörg José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Kai Karl Karsten
    Keith Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle Lars Laurent Lawrence Leo Leon Léon Leonard Leonardo Lorenzo
    Lothar Louis Luc Luca Lucas Ludwig Luigi Luis Lutz Mahmoud Manfred Manuel Marc Marcel Marco Marcos Marcus Mario
    Mark Markus Mateo Mathias Mathieu Matteo Matthew Matthias Maurice Max Maxime Maximilian Michael Michel Miguel Mike
    Mohamed Mohammad Mohammed Moritz Muhammad Mustafa Nathan Neil Nicholas Nick Nicolas Nicolás Niels Niklas Nils Noah
    Norbert Olaf Oleg Oliver Olivier Omar Óscar Oscar Oskar Otto Pablo Pascal Patrice Patrick Pedro Philip Philipp
    Philippe Phillip Pierre Rafael Rahul Rainer Raj Ralf Ralph Ramón Raúl Raymond Reinhard Rémi René Ricardo Richard
    Robert Roberto Robin Rodrigo Roger Roland Rolf Roman Ronald Rubén Rudolf Rupert Russell Ryan Salvador Sam Samuel
    Santiago Scott Sean Sebastian Sébastien Sergio Siegfried Simon Stefan Stefano Stéphane Stephan Stephen Steve Steven
    Stuart Sven Terry Theo Théo Theodor Thierry Thorsten Tim Timothy Tobias Todd Tom Tomás Tony Torsten Tyler Udo Ulrich
    Uwe Valentin Vicente Víctor Victor Viktor Vincent Volker Walter Wayne Werner Wilhelm William Wolfgang Xavier Yann
    Yannick Yusuf Yves Zachary""",
    """Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна Алина Александра Алёна Алла Анастасия Валентина Валерия
    Варвара Вера Вероника Виктория Галина Дарья Евгения Екатерина Елизавета Зинаида Зоя Инна Ксения Лариса Лидия Любовь
    Людмила Маргарита Марина Надежда Наталия Нина Оксана Полина Раиса Софья София Тамара Юлия Яна""",
    """Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Александр Анатолий Антон Аркадий Артём Артур Борис Вадим
    Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Евгений
    Егор Игорь Илья Кирилл Константин Леонид Максим Никита Олег Пётр Роман Руслан Семён Станислав Степан Тимур Фёдор
    Юрий Яков Ярослав""",
    "Αικατερίνη Άννα Βασιλική Γεωργία Ελένη Ειρήνη Ευαγγελία Ιωάννα Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα",
    "Αθανάσιος Αλέξανδρος Ανδρέας Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Κωνσταντίνος Μιχάλης "
    "Νίκος Νικόλαος Παναγιώτης Σπύρος Χρήστος",
))


def read_given_names(table: DataFrame) -> tuple[tuple[str, ...], ...]:
    """Groups of given names from a table with name, gender and script; a name in several groups counts in the first."""
    first = table.where("name rlike '^\\\\p{Lu}\\\\p{L}+$'").groupBy(F.lower("name").alias("_key")).agg(
        F.min(F.struct("gender", "script", "name")).alias("_first"))
    groups = first.groupBy("_first.gender", "_first.script").agg(F.sort_array(F.collect_list("_first.name")).alias("names"))
    return tuple(tuple(r.names) for r in groups.orderBy("gender", "script").collect())


def any_of(words: list[str]) -> str:
    """A pattern for any of the words that reads each shared beginning once, so that its cost hardly grows with them."""
    branches = []
    for head, same in groupby(sorted(set(words), reverse=True), key=lambda word: word[:1]):
        rest = [word[1:] for word in same]
        branches.append(re.escape(head) + (any_of(rest) if any(rest) else ""))
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
